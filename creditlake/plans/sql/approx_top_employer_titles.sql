-- The 20 most common normalised job titles, counted exactly.
WITH t AS (SELECT lower(trim(regexp_replace(emp_title, '\s+', ' ', 'g'))) AS title FROM loan_accounts
           WHERE emp_title IS NOT NULL AND emp_title <> 'null'),
c AS (SELECT title, count(*) AS accounts FROM t WHERE title <> '' GROUP BY title)
SELECT title, accounts, CAST(row_number() OVER (ORDER BY accounts DESC, title) AS INTEGER) AS rank
FROM c ORDER BY accounts DESC, title LIMIT 20
