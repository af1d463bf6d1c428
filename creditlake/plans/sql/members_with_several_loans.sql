-- Members with two or more distinct loans.
WITH {cleaned},
d AS (SELECT DISTINCT * FROM c_loans WHERE loan_id IS NOT NULL AND member_id IS NOT NULL),
f AS (SELECT member_id, sum(funded_amount) AS funded_total FROM (SELECT DISTINCT member_id, loan_id, funded_amount FROM d) GROUP BY 1)
SELECT member_id, count(DISTINCT loan_id) AS loans, any_value(f.funded_total) AS funded_total
FROM d JOIN f USING (member_id) GROUP BY member_id HAVING count(DISTINCT loan_id) >= 2
