-- Each value of a customer that differs from the record before, from the customer feed through the daily drops.
WITH d AS (SELECT *, CAST(try_strptime(regexp_extract(drop_file, '^customer_drop_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) AS day FROM borrower_drops),
u AS (SELECT cust_id, day, mem_id, fst_name, lst_name, prm_status, age, state, country FROM d WHERE day IS NOT NULL
      UNION ALL SELECT cust_id, NULL, mem_id, fst_name, lst_name, prm_status, CAST(age AS VARCHAR), state, country FROM borrowers),
r AS (SELECT *, row_number() OVER (PARTITION BY cust_id, day ORDER BY mem_id DESC NULLS LAST, fst_name DESC NULLS LAST,
        lst_name DESC NULLS LAST, prm_status DESC NULLS LAST, age DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) AS rk FROM u),
one AS (SELECT cust_id, day, row_number() OVER (PARTITION BY cust_id ORDER BY day NULLS FIRST) AS k, mem_id, fst_name, lst_name, prm_status,
          CASE WHEN regexp_matches(age, '^ *[+-]?[0-9]+ *$') THEN CAST(TRY_CAST(trim(age) AS INTEGER) AS VARCHAR) END AS age, state, country
        FROM r WHERE rk = 1),
v AS (SELECT cust_id, day, k, unnest(['member_id', 'first_name', 'last_name', 'permanent_status', 'age', 'state', 'country']) AS name,
             unnest([mem_id, fst_name, lst_name, prm_status, age, state, country]) AS value FROM one)
SELECT b.cust_id AS customer_id, b.day AS drop_date, b.name AS column_name, a.value AS old_value, b.value AS new_value
FROM v a JOIN v b ON a.cust_id = b.cust_id AND b.k = a.k + 1 AND a.name = b.name WHERE a.value IS DISTINCT FROM b.value
