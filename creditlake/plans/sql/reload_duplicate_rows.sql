-- Rows, distinct rows and extra copies per raw table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS extra_copies FROM (
SELECT 'borrowers' AS table_name, (SELECT count(*) FROM borrowers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM borrowers)) AS distinct_rows
UNION ALL SELECT 'borrower_drops' AS table_name, (SELECT count(*) FROM borrower_drops) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM borrower_drops)) AS distinct_rows
UNION ALL SELECT 'loan_accounts' AS table_name, (SELECT count(*) FROM loan_accounts) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_accounts)) AS distinct_rows
UNION ALL SELECT 'loans' AS table_name, (SELECT count(*) FROM loans) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loans)) AS distinct_rows
UNION ALL SELECT 'loan_payments' AS table_name, (SELECT count(*) FROM loan_payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_payments)) AS distinct_rows
UNION ALL SELECT 'credit_history' AS table_name, (SELECT count(*) FROM credit_history) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_history)) AS distinct_rows
UNION ALL SELECT 'loan_investors' AS table_name, (SELECT count(*) FROM loan_investors) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_investors)) AS distinct_rows)
