-- Failing (row, column) pairs of the raw feeds, with the reason.
SELECT 'accounts' AS feed, CAST(acc_id AS VARCHAR) AS record_id, 'acc_id' AS column_name, 'missing' AS reason FROM loan_accounts WHERE (acc_id IS NULL OR acc_id = 'null')
UNION ALL SELECT 'accounts' AS feed, CAST(acc_id AS VARCHAR) AS record_id, 'mem_id' AS column_name, 'missing' AS reason FROM loan_accounts WHERE (mem_id IS NULL OR mem_id = 'null')
UNION ALL SELECT 'accounts' AS feed, CAST(acc_id AS VARCHAR) AS record_id, 'loan_id' AS column_name, 'missing' AS reason FROM loan_accounts WHERE (loan_id IS NULL OR loan_id = 'null')
UNION ALL SELECT 'loans' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'loan_id' AS column_name, 'missing' AS reason FROM loans WHERE (loan_id IS NULL OR loan_id = 'null')
UNION ALL SELECT 'loans' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'mem_id' AS column_name, 'missing' AS reason FROM loans WHERE (mem_id IS NULL OR mem_id = 'null')
UNION ALL SELECT 'loans' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'acc_id' AS column_name, 'missing' AS reason FROM loans WHERE (acc_id IS NULL OR acc_id = 'null')
UNION ALL SELECT 'payments' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'loan_id' AS column_name, 'missing' AS reason FROM loan_payments WHERE (loan_id IS NULL OR loan_id = 'null')
UNION ALL SELECT 'payments' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'mem_id' AS column_name, 'missing' AS reason FROM loan_payments WHERE (mem_id IS NULL OR mem_id = 'null')
UNION ALL SELECT 'payments' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'latest_transaction' AS column_name, 'missing' AS reason FROM loan_payments WHERE (latest_transaction IS NULL OR latest_transaction = 'null')
UNION ALL SELECT 'defaulters' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'loan_id' AS column_name, 'missing' AS reason FROM credit_history WHERE (loan_id IS NULL OR loan_id = 'null')
UNION ALL SELECT 'defaulters' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'mem_id' AS column_name, 'missing' AS reason FROM credit_history WHERE (mem_id IS NULL OR mem_id = 'null')
UNION ALL SELECT 'defaulters' AS feed, CAST(loan_id AS VARCHAR) AS record_id, 'def_id' AS column_name, 'missing' AS reason FROM credit_history WHERE (def_id IS NULL OR def_id = 'null')
UNION ALL SELECT 'investors' AS feed, CAST(investor_loan_id AS VARCHAR) AS record_id, 'investor_loan_id' AS column_name, 'missing' AS reason FROM loan_investors WHERE (investor_loan_id IS NULL OR investor_loan_id = 'null')
UNION ALL SELECT 'investors' AS feed, CAST(investor_loan_id AS VARCHAR) AS record_id, 'loan_id' AS column_name, 'missing' AS reason FROM loan_investors WHERE (loan_id IS NULL OR loan_id = 'null')
UNION ALL SELECT 'investors' AS feed, CAST(investor_loan_id AS VARCHAR) AS record_id, 'investor_id' AS column_name, 'missing' AS reason FROM loan_investors WHERE (investor_id IS NULL OR investor_id = 'null')
UNION ALL SELECT 'investors' AS feed, CAST(investor_loan_id AS VARCHAR) AS record_id, 'investor_type' AS column_name, 'missing' AS reason FROM loan_investors WHERE (investor_type IS NULL OR investor_type = 'null')
UNION ALL SELECT 'investors' AS feed, CAST(investor_loan_id AS VARCHAR) AS record_id, 'age' AS column_name, 'missing' AS reason FROM loan_investors WHERE age IS NULL
UNION ALL SELECT 'investors' AS feed, CAST(investor_loan_id AS VARCHAR) AS record_id, 'state' AS column_name, 'missing' AS reason FROM loan_investors WHERE (state IS NULL OR state = 'null')
UNION ALL SELECT 'investors' AS feed, CAST(investor_loan_id AS VARCHAR) AS record_id, 'country' AS column_name, 'missing' AS reason FROM loan_investors WHERE (country IS NULL OR country = 'null')
UNION ALL SELECT 'loans', CAST(loan_id AS VARCHAR), 'term', 'unparseable' FROM loans WHERE term IS NOT NULL AND term <> 'null' AND NOT regexp_matches(replace(term, 'months', ''), '^ *[+-]?[0-9]+ *$')
UNION ALL SELECT 'loans', CAST(loan_id AS VARCHAR), 'interest', 'unparseable' FROM loans WHERE interest IS NOT NULL AND interest <> 'null' AND TRY_CAST(trim(replace(interest, '%', '')) AS FLOAT) IS NULL
UNION ALL SELECT 'loans', CAST(loan_id AS VARCHAR), 'issue_date', 'unparseable' FROM loans WHERE issue_date IS NOT NULL AND issue_date <> 'null' AND NOT regexp_matches(issue_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
UNION ALL SELECT 'accounts', CAST(acc_id AS VARCHAR), 'emp_length', 'unparseable' FROM loan_accounts WHERE emp_length IS NOT NULL AND emp_length <> 'null' AND emp_length NOT IN ('n/a', '< 1 year', '10+ years') AND NOT regexp_matches(replace(replace(emp_length, 'years', ''), 'year', ''), '^ *[+-]?[0-9]+ *$')
