-- Mean funded amount over annual income per grade.
WITH {cleaned}
SELECT a.grade, count(*) AS pairs, avg(l.funded_amount / CAST(a.annual_income AS DOUBLE)) AS avg_ratio
FROM (SELECT DISTINCT * FROM c_loans) l JOIN (SELECT DISTINCT * FROM c_accounts) a ON l.loan_id = a.loan_id
WHERE a.annual_income > 0 AND l.funded_amount IS NOT NULL GROUP BY 1
