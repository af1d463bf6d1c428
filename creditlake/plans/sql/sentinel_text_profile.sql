-- Per text column of every raw table: text null, other-case null and real NULLs.
SELECT 'borrowers' AS table_name, 'cust_id' AS column_name, count(*) FILTER (WHERE cust_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(cust_id, ' ')) = 'null' AND cust_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE cust_id IS NULL) AS null_rows FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'mem_id' AS column_name, count(*) FILTER (WHERE mem_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(mem_id, ' ')) = 'null' AND mem_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE mem_id IS NULL) AS null_rows FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'fst_name' AS column_name, count(*) FILTER (WHERE fst_name = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(fst_name, ' ')) = 'null' AND fst_name <> 'null') AS other_case_rows, count(*) FILTER (WHERE fst_name IS NULL) AS null_rows FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'lst_name' AS column_name, count(*) FILTER (WHERE lst_name = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(lst_name, ' ')) = 'null' AND lst_name <> 'null') AS other_case_rows, count(*) FILTER (WHERE lst_name IS NULL) AS null_rows FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'prm_status' AS column_name, count(*) FILTER (WHERE prm_status = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(prm_status, ' ')) = 'null' AND prm_status <> 'null') AS other_case_rows, count(*) FILTER (WHERE prm_status IS NULL) AS null_rows FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(state, ' ')) = 'null' AND state <> 'null') AS other_case_rows, count(*) FILTER (WHERE state IS NULL) AS null_rows FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(country, ' ')) = 'null' AND country <> 'null') AS other_case_rows, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM borrowers
UNION ALL SELECT 'borrower_drops' AS table_name, 'cust_id' AS column_name, count(*) FILTER (WHERE cust_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(cust_id, ' ')) = 'null' AND cust_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE cust_id IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'mem_id' AS column_name, count(*) FILTER (WHERE mem_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(mem_id, ' ')) = 'null' AND mem_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE mem_id IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'fst_name' AS column_name, count(*) FILTER (WHERE fst_name = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(fst_name, ' ')) = 'null' AND fst_name <> 'null') AS other_case_rows, count(*) FILTER (WHERE fst_name IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'lst_name' AS column_name, count(*) FILTER (WHERE lst_name = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(lst_name, ' ')) = 'null' AND lst_name <> 'null') AS other_case_rows, count(*) FILTER (WHERE lst_name IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'prm_status' AS column_name, count(*) FILTER (WHERE prm_status = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(prm_status, ' ')) = 'null' AND prm_status <> 'null') AS other_case_rows, count(*) FILTER (WHERE prm_status IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(age, ' ')) = 'null' AND age <> 'null') AS other_case_rows, count(*) FILTER (WHERE age IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(state, ' ')) = 'null' AND state <> 'null') AS other_case_rows, count(*) FILTER (WHERE state IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(country, ' ')) = 'null' AND country <> 'null') AS other_case_rows, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'borrower_drops' AS table_name, 'drop_file' AS column_name, count(*) FILTER (WHERE drop_file = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(drop_file, ' ')) = 'null' AND drop_file <> 'null') AS other_case_rows, count(*) FILTER (WHERE drop_file IS NULL) AS null_rows FROM borrower_drops
UNION ALL SELECT 'loan_accounts' AS table_name, 'acc_id' AS column_name, count(*) FILTER (WHERE acc_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(acc_id, ' ')) = 'null' AND acc_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE acc_id IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'mem_id' AS column_name, count(*) FILTER (WHERE mem_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(mem_id, ' ')) = 'null' AND mem_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE mem_id IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(loan_id, ' ')) = 'null' AND loan_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE loan_id IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'grade' AS column_name, count(*) FILTER (WHERE grade = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(grade, ' ')) = 'null' AND grade <> 'null') AS other_case_rows, count(*) FILTER (WHERE grade IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'sub_grade' AS column_name, count(*) FILTER (WHERE sub_grade = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(sub_grade, ' ')) = 'null' AND sub_grade <> 'null') AS other_case_rows, count(*) FILTER (WHERE sub_grade IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'emp_title' AS column_name, count(*) FILTER (WHERE emp_title = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(emp_title, ' ')) = 'null' AND emp_title <> 'null') AS other_case_rows, count(*) FILTER (WHERE emp_title IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'emp_length' AS column_name, count(*) FILTER (WHERE emp_length = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(emp_length, ' ')) = 'null' AND emp_length <> 'null') AS other_case_rows, count(*) FILTER (WHERE emp_length IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'home_ownership' AS column_name, count(*) FILTER (WHERE home_ownership = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(home_ownership, ' ')) = 'null' AND home_ownership <> 'null') AS other_case_rows, count(*) FILTER (WHERE home_ownership IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'verification_status' AS column_name, count(*) FILTER (WHERE verification_status = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(verification_status, ' ')) = 'null' AND verification_status <> 'null') AS other_case_rows, count(*) FILTER (WHERE verification_status IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'application_type' AS column_name, count(*) FILTER (WHERE application_type = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(application_type, ' ')) = 'null' AND application_type <> 'null') AS other_case_rows, count(*) FILTER (WHERE application_type IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loan_accounts' AS table_name, 'verification_status_joint' AS column_name, count(*) FILTER (WHERE verification_status_joint = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(verification_status_joint, ' ')) = 'null' AND verification_status_joint <> 'null') AS other_case_rows, count(*) FILTER (WHERE verification_status_joint IS NULL) AS null_rows FROM loan_accounts
UNION ALL SELECT 'loans' AS table_name, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(loan_id, ' ')) = 'null' AND loan_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE loan_id IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'mem_id' AS column_name, count(*) FILTER (WHERE mem_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(mem_id, ' ')) = 'null' AND mem_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE mem_id IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'acc_id' AS column_name, count(*) FILTER (WHERE acc_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(acc_id, ' ')) = 'null' AND acc_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE acc_id IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'term' AS column_name, count(*) FILTER (WHERE term = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(term, ' ')) = 'null' AND term <> 'null') AS other_case_rows, count(*) FILTER (WHERE term IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'interest' AS column_name, count(*) FILTER (WHERE interest = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(interest, ' ')) = 'null' AND interest <> 'null') AS other_case_rows, count(*) FILTER (WHERE interest IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'issue_date' AS column_name, count(*) FILTER (WHERE issue_date = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(issue_date, ' ')) = 'null' AND issue_date <> 'null') AS other_case_rows, count(*) FILTER (WHERE issue_date IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'loan_status' AS column_name, count(*) FILTER (WHERE loan_status = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(loan_status, ' ')) = 'null' AND loan_status <> 'null') AS other_case_rows, count(*) FILTER (WHERE loan_status IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'purpose' AS column_name, count(*) FILTER (WHERE purpose = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(purpose, ' ')) = 'null' AND purpose <> 'null') AS other_case_rows, count(*) FILTER (WHERE purpose IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE title = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(title, ' ')) = 'null' AND title <> 'null') AS other_case_rows, count(*) FILTER (WHERE title IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loans' AS table_name, 'disbursement_method' AS column_name, count(*) FILTER (WHERE disbursement_method = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(disbursement_method, ' ')) = 'null' AND disbursement_method <> 'null') AS other_case_rows, count(*) FILTER (WHERE disbursement_method IS NULL) AS null_rows FROM loans
UNION ALL SELECT 'loan_payments' AS table_name, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(loan_id, ' ')) = 'null' AND loan_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE loan_id IS NULL) AS null_rows FROM loan_payments
UNION ALL SELECT 'loan_payments' AS table_name, 'mem_id' AS column_name, count(*) FILTER (WHERE mem_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(mem_id, ' ')) = 'null' AND mem_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE mem_id IS NULL) AS null_rows FROM loan_payments
UNION ALL SELECT 'loan_payments' AS table_name, 'latest_transaction' AS column_name, count(*) FILTER (WHERE latest_transaction = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(latest_transaction, ' ')) = 'null' AND latest_transaction <> 'null') AS other_case_rows, count(*) FILTER (WHERE latest_transaction IS NULL) AS null_rows FROM loan_payments
UNION ALL SELECT 'loan_payments' AS table_name, 'pymnt_method' AS column_name, count(*) FILTER (WHERE pymnt_method = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(pymnt_method, ' ')) = 'null' AND pymnt_method <> 'null') AS other_case_rows, count(*) FILTER (WHERE pymnt_method IS NULL) AS null_rows FROM loan_payments
UNION ALL SELECT 'credit_history' AS table_name, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(loan_id, ' ')) = 'null' AND loan_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE loan_id IS NULL) AS null_rows FROM credit_history
UNION ALL SELECT 'credit_history' AS table_name, 'mem_id' AS column_name, count(*) FILTER (WHERE mem_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(mem_id, ' ')) = 'null' AND mem_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE mem_id IS NULL) AS null_rows FROM credit_history
UNION ALL SELECT 'credit_history' AS table_name, 'def_id' AS column_name, count(*) FILTER (WHERE def_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(def_id, ' ')) = 'null' AND def_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE def_id IS NULL) AS null_rows FROM credit_history
UNION ALL SELECT 'credit_history' AS table_name, 'hardship_flag' AS column_name, count(*) FILTER (WHERE hardship_flag = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(hardship_flag, ' ')) = 'null' AND hardship_flag <> 'null') AS other_case_rows, count(*) FILTER (WHERE hardship_flag IS NULL) AS null_rows FROM credit_history
UNION ALL SELECT 'credit_history' AS table_name, 'hardship_type' AS column_name, count(*) FILTER (WHERE hardship_type = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(hardship_type, ' ')) = 'null' AND hardship_type <> 'null') AS other_case_rows, count(*) FILTER (WHERE hardship_type IS NULL) AS null_rows FROM credit_history
UNION ALL SELECT 'loan_investors' AS table_name, 'investor_loan_id' AS column_name, count(*) FILTER (WHERE investor_loan_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(investor_loan_id, ' ')) = 'null' AND investor_loan_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE investor_loan_id IS NULL) AS null_rows FROM loan_investors
UNION ALL SELECT 'loan_investors' AS table_name, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(loan_id, ' ')) = 'null' AND loan_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE loan_id IS NULL) AS null_rows FROM loan_investors
UNION ALL SELECT 'loan_investors' AS table_name, 'investor_id' AS column_name, count(*) FILTER (WHERE investor_id = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(investor_id, ' ')) = 'null' AND investor_id <> 'null') AS other_case_rows, count(*) FILTER (WHERE investor_id IS NULL) AS null_rows FROM loan_investors
UNION ALL SELECT 'loan_investors' AS table_name, 'investor_type' AS column_name, count(*) FILTER (WHERE investor_type = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(investor_type, ' ')) = 'null' AND investor_type <> 'null') AS other_case_rows, count(*) FILTER (WHERE investor_type IS NULL) AS null_rows FROM loan_investors
UNION ALL SELECT 'loan_investors' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(state, ' ')) = 'null' AND state <> 'null') AS other_case_rows, count(*) FILTER (WHERE state IS NULL) AS null_rows FROM loan_investors
UNION ALL SELECT 'loan_investors' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country = 'null') AS null_text_rows, count(*) FILTER (WHERE lower(trim(country, ' ')) = 'null' AND country <> 'null') AS other_case_rows, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM loan_investors
