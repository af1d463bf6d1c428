-- Keys shared by two or more distinct source triples.
WITH k AS (
  SELECT 'customers' AS feed, sha256(mem_id || CAST(age AS VARCHAR) || state) AS key, mem_id AS p1, CAST(age AS VARCHAR) AS p2, state AS p3 FROM borrowers
  UNION ALL SELECT 'accounts' AS feed, sha256(nullif(acc_id, 'null') || nullif(mem_id, 'null') || nullif(loan_id, 'null')) AS key, nullif(acc_id, 'null') AS p1, nullif(mem_id, 'null') AS p2, nullif(loan_id, 'null') AS p3 FROM loan_accounts
  UNION ALL SELECT 'loans' AS feed, sha256(loan_id || mem_id || CAST(loan_amnt AS VARCHAR)) AS key, loan_id AS p1, mem_id AS p2, CAST(loan_amnt AS VARCHAR) AS p3 FROM loans
  UNION ALL SELECT 'payments' AS feed, sha256(loan_id || mem_id || latest_transaction) AS key, loan_id AS p1, mem_id AS p2, latest_transaction AS p3 FROM loan_payments
  UNION ALL SELECT 'defaulters' AS feed, sha256(loan_id || mem_id || def_id) AS key, loan_id AS p1, mem_id AS p2, def_id AS p3 FROM credit_history
  UNION ALL SELECT 'investors' AS feed, sha256(investor_loan_id || loan_id || investor_type) AS key, investor_loan_id AS p1, loan_id AS p2, investor_type AS p3 FROM loan_investors)
SELECT feed, key, count(DISTINCT (p1, p2, p3)) AS triples FROM k WHERE key IS NOT NULL
GROUP BY feed, key HAVING count(DISTINCT (p1, p2, p3)) >= 2
