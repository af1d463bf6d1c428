-- One current row per customer: its newest daily drop, else the customer feed.
WITH d AS (SELECT *, CAST(try_strptime(regexp_extract(drop_file, '^customer_drop_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) AS day FROM borrower_drops),
u AS (SELECT cust_id, day, mem_id, fst_name, lst_name, prm_status, age, state, country FROM d WHERE day IS NOT NULL
      UNION ALL SELECT cust_id, NULL, mem_id, fst_name, lst_name, prm_status, CAST(age AS VARCHAR), state, country FROM borrowers),
r AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY day DESC NULLS LAST, mem_id DESC NULLS LAST, fst_name DESC NULLS LAST,
        lst_name DESC NULLS LAST, prm_status DESC NULLS LAST, age DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) AS rk FROM u)
SELECT cust_id AS customer_id, mem_id AS member_id, fst_name AS first_name, lst_name AS last_name, prm_status AS permanent_status,
       CASE WHEN regexp_matches(age, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(age) AS INTEGER) END AS age, state, country, day AS last_drop
FROM r WHERE rk = 1
