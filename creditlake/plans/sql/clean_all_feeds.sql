-- Rows written per feed in one batch load.
SELECT 'customers' AS feed, count(*) AS rows FROM borrowers
UNION ALL SELECT 'accounts', count(*) FROM loan_accounts
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'payments', count(*) FROM loan_payments
UNION ALL SELECT 'defaulters', count(*) FROM credit_history
UNION ALL SELECT 'investors', count(*) FROM loan_investors
