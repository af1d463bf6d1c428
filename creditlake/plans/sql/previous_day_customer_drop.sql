-- The drop of the day after the newest drop's eve: the newest drop.
WITH d AS (SELECT *, strptime(regexp_extract(drop_file, 'customer_drop_([0-9]{8})\.csv', 1), '%d%m%Y') AS day FROM borrower_drops)
SELECT cust_id, mem_id, fst_name, lst_name, prm_status, age, state, country FROM d
WHERE day = (SELECT max(day) FROM d)
