-- Version history of customer records from the daily drops.
WITH d AS (SELECT DISTINCT *, CAST(strptime(regexp_extract(drop_file, 'customer_drop_([0-9]{8})\.csv', 1), '%d%m%Y') AS DATE) AS drop_date
           FROM borrower_drops),
p AS (SELECT cust_id, drop_date, arg_max((mem_id, fst_name, lst_name, prm_status, age, state, country),
                                           (mem_id IS NOT NULL, coalesce(mem_id, ''), fst_name IS NOT NULL, coalesce(fst_name, ''), lst_name IS NOT NULL, coalesce(lst_name, ''), prm_status IS NOT NULL, coalesce(prm_status, ''), age IS NOT NULL, coalesce(age, ''), state IS NOT NULL, coalesce(state, ''), country IS NOT NULL, coalesce(country, ''))) AS v
      FROM d GROUP BY 1, 2),
s AS (SELECT *, lag(v) OVER (PARTITION BY cust_id ORDER BY drop_date) AS prev FROM p),
vs AS (SELECT cust_id, v, drop_date AS valid_from FROM s WHERE prev IS NULL OR v IS DISTINCT FROM prev)
SELECT cust_id, v[1] AS mem_id, v[2] AS fst_name, v[3] AS lst_name, v[4] AS prm_status, v[5] AS age, v[6] AS state, v[7] AS country,
       valid_from, lead(valid_from) OVER (PARTITION BY cust_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY cust_id ORDER BY valid_from) IS NULL AS is_current FROM vs
