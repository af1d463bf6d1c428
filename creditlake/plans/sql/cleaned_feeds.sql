-- The six raw feeds cleaned as the cleaning jobs define them, with the
-- default load time. Whole numbers are read only from plain digit text.
c_customers AS (
  SELECT sha256(mem_id || CAST(age AS VARCHAR) || state) AS customer_key,
         TIMESTAMP '2027-01-01 00:00:00' AS ingest_date,
         cust_id AS customer_id, mem_id AS member_id, fst_name AS first_name,
         lst_name AS last_name, prm_status AS permanent_status, age, state, country
  FROM borrowers
),
c_accounts AS (
  SELECT sha256(nullif(acc_id, 'null') || nullif(mem_id, 'null') || nullif(loan_id, 'null')) AS account_key,
         TIMESTAMP '2027-01-01 00:00:00' AS ingest_date,
         nullif(acc_id, 'null') AS account_id, nullif(mem_id, 'null') AS member_id,
         nullif(loan_id, 'null') AS loan_id, nullif(grade, 'null') AS grade,
         nullif(sub_grade, 'null') AS sub_grade, nullif(emp_title, 'null') AS employee_designation,
         CASE WHEN emp_length = 'n/a' THEN NULL
              WHEN emp_length = '< 1 year' THEN 1
              WHEN emp_length = '10+ years' THEN 10
              WHEN regexp_matches(replace(replace(emp_length, 'years', ''), 'year', ''), '^ *[+-]?[0-9]+ *$')
                THEN TRY_CAST(trim(replace(replace(emp_length, 'years', ''), 'year', '')) AS INTEGER)
         END AS employee_experience,
         nullif(home_ownership, 'null') AS home_ownership, annual_inc AS annual_income,
         nullif(verification_status, 'null') AS verification_status,
         tot_hi_cred_lim AS total_high_credit_limit,
         nullif(application_type, 'null') AS application_type,
         annual_inc_joint AS annual_income_joint,
         nullif(verification_status_joint, 'null') AS verification_status_joint
  FROM loan_accounts
),
c_loans AS (
  SELECT sha256(loan_id || mem_id || CAST(loan_amnt AS VARCHAR)) AS loan_key,
         TIMESTAMP '2027-01-01 00:00:00' AS ingest_date,
         nullif(loan_id, 'null') AS loan_id, nullif(mem_id, 'null') AS member_id,
         nullif(acc_id, 'null') AS account_id, loan_amnt AS loan_amount, fnd_amt AS funded_amount,
         CASE WHEN regexp_matches(replace(term, 'months', ''), '^ *[+-]?[0-9]+ *$')
              THEN TRY_CAST(trim(replace(term, 'months', '')) AS INTEGER) END AS term,
         TRY_CAST(trim(replace(interest, '%', '')) AS FLOAT) AS interest,
         installment,
         CASE WHEN regexp_matches(issue_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE) END AS issue_date,
         nullif(loan_status, 'null') AS loan_status, nullif(purpose, 'null') AS purpose,
         nullif(title, 'null') AS title, nullif(disbursement_method, 'null') AS disbursement_method
  FROM loans
),
c_payments AS (
  SELECT sha256(loan_id || mem_id || latest_transaction) AS payments_key,
         TIMESTAMP '2027-01-01 00:00:00' AS ingest_date,
         nullif(loan_id, 'null') AS loan_id, nullif(mem_id, 'null') AS member_id,
         nullif(latest_transaction, 'null') AS latest_transaction,
         funded_amnt_inv AS funded_amount_investor, total_pymnt_rec AS total_payment_recorded,
         installment, last_pymnt_amnt AS last_payment_amount, last_pymnt_d AS last_payment_date,
         next_pymnt_d AS next_payment_date, nullif(pymnt_method, 'null') AS payment_method
  FROM loan_payments
),
c_defaulters AS (
  SELECT sha256(loan_id || mem_id || def_id) AS loan_default_key,
         TIMESTAMP '2027-01-01 00:00:00' AS ingest_date,
         nullif(loan_id, 'null') AS loan_id, nullif(mem_id, 'null') AS member_id,
         nullif(def_id, 'null') AS loan_defaulter_id, delinq_2yrs AS defaulters_2yrs,
         CAST(delinq_amnt AS DOUBLE) AS defaulters_amount, pub_rec AS public_records,
         pub_rec_bankruptcies AS public_record_bankruptcies, inq_last_6mths AS enquiries_6mnths,
         total_rec_late_fee AS late_fee, nullif(hardship_flag, 'null') AS hardship_flag,
         nullif(hardship_type, 'null') AS hardship_type, hardship_length, hardship_amount
  FROM credit_history
),
c_investors AS (
  SELECT sha256(investor_loan_id || loan_id || investor_type) AS investors_key,
         TIMESTAMP '2027-01-01 00:00:00' AS ingest_date,
         nullif(investor_loan_id, 'null') AS investor_loan_id, nullif(loan_id, 'null') AS loan_id,
         nullif(investor_id, 'null') AS investor_id, loan_fund_amnt,
         nullif(investor_type, 'null') AS investor_type, age,
         nullif(state, 'null') AS state, nullif(country, 'null') AS country
  FROM loan_investors
)
