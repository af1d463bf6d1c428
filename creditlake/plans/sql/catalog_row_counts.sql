-- Rows per registered lending table except investors.
SELECT 'customer_details_external' AS table_name, count(*) AS row_count FROM borrowers
UNION ALL SELECT 'account_details_external', count(*) FROM loan_accounts
UNION ALL SELECT 'loan_details_external', count(*) FROM loans
UNION ALL SELECT 'payment_details_external', count(*) FROM loan_payments
UNION ALL SELECT 'loandefaulters_details_external', count(*) FROM credit_history
