-- Loans with a NULL interest before and after cleaning.
WITH {cleaned}
SELECT 'raw' AS stage, count(*) FILTER (WHERE interest IS NULL) AS rows FROM loans
UNION ALL
SELECT 'cleaned', count(*) FILTER (WHERE interest IS NULL) FROM c_loans
