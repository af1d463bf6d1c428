-- The declared columns of the six registered lending tables.
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type
FROM (VALUES
  ('customer_details_external', 'customer_key', 1, 'string'),
  ('customer_details_external', 'ingest_date', 2, 'timestamp'),
  ('customer_details_external', 'customer_id', 3, 'string'),
  ('customer_details_external', 'member_id', 4, 'string'),
  ('customer_details_external', 'first_name', 5, 'string'),
  ('customer_details_external', 'last_name', 6, 'string'),
  ('customer_details_external', 'permanent_status', 7, 'string'),
  ('customer_details_external', 'age', 8, 'int'),
  ('customer_details_external', 'state', 9, 'string'),
  ('customer_details_external', 'country', 10, 'string'),
  ('account_details_external', 'account_key', 1, 'string'),
  ('account_details_external', 'ingest_date', 2, 'timestamp'),
  ('account_details_external', 'account_id', 3, 'string'),
  ('account_details_external', 'member_id', 4, 'string'),
  ('account_details_external', 'loan_id', 5, 'string'),
  ('account_details_external', 'grade', 6, 'string'),
  ('account_details_external', 'sub_grade', 7, 'string'),
  ('account_details_external', 'employee_designation', 8, 'string'),
  ('account_details_external', 'employee_experience', 9, 'int'),
  ('account_details_external', 'home_ownership', 10, 'string'),
  ('account_details_external', 'annual_income', 11, 'float'),
  ('account_details_external', 'verification_status', 12, 'string'),
  ('account_details_external', 'total_high_credit_limit', 13, 'float'),
  ('account_details_external', 'application_type', 14, 'string'),
  ('account_details_external', 'annual_income_joint', 15, 'float'),
  ('account_details_external', 'verification_status_joint', 16, 'string'),
  ('loan_details_external', 'loan_key', 1, 'string'),
  ('loan_details_external', 'ingest_date', 2, 'timestamp'),
  ('loan_details_external', 'loan_id', 3, 'string'),
  ('loan_details_external', 'member_id', 4, 'string'),
  ('loan_details_external', 'account_id', 5, 'string'),
  ('loan_details_external', 'loan_amount', 6, 'double'),
  ('loan_details_external', 'funded_amount', 7, 'double'),
  ('loan_details_external', 'term', 8, 'int'),
  ('loan_details_external', 'interest', 9, 'float'),
  ('loan_details_external', 'installment', 10, 'float'),
  ('loan_details_external', 'issue_date', 11, 'date'),
  ('loan_details_external', 'loan_status', 12, 'string'),
  ('loan_details_external', 'purpose', 13, 'string'),
  ('loan_details_external', 'title', 14, 'string'),
  ('loan_details_external', 'disbursement_method', 15, 'string'),
  ('payment_details_external', 'payments_key', 1, 'string'),
  ('payment_details_external', 'ingest_date', 2, 'timestamp'),
  ('payment_details_external', 'loan_id', 3, 'string'),
  ('payment_details_external', 'member_id', 4, 'string'),
  ('payment_details_external', 'latest_transaction', 5, 'string'),
  ('payment_details_external', 'funded_amount_investor', 6, 'double'),
  ('payment_details_external', 'total_payment_recorded', 7, 'float'),
  ('payment_details_external', 'installment', 8, 'float'),
  ('payment_details_external', 'last_payment_amount', 9, 'float'),
  ('payment_details_external', 'last_payment_date', 10, 'date'),
  ('payment_details_external', 'next_payment_date', 11, 'date'),
  ('payment_details_external', 'payment_method', 12, 'string'),
  ('loandefaulters_details_external', 'loan_default_key', 1, 'string'),
  ('loandefaulters_details_external', 'ingest_date', 2, 'timestamp'),
  ('loandefaulters_details_external', 'loan_id', 3, 'string'),
  ('loandefaulters_details_external', 'member_id', 4, 'string'),
  ('loandefaulters_details_external', 'loan_defaulter_id', 5, 'string'),
  ('loandefaulters_details_external', 'defaulters_2yrs', 6, 'int'),
  ('loandefaulters_details_external', 'defaulters_amount', 7, 'double'),
  ('loandefaulters_details_external', 'public_records', 8, 'int'),
  ('loandefaulters_details_external', 'public_record_bankruptcies', 9, 'int'),
  ('loandefaulters_details_external', 'enquiries_6mnths', 10, 'int'),
  ('loandefaulters_details_external', 'late_fee', 11, 'float'),
  ('loandefaulters_details_external', 'hardship_flag', 12, 'string'),
  ('loandefaulters_details_external', 'hardship_type', 13, 'string'),
  ('loandefaulters_details_external', 'hardship_length', 14, 'int'),
  ('loandefaulters_details_external', 'hardship_amount', 15, 'float'),
  ('investors_details_details', 'investors_key', 1, 'string'),
  ('investors_details_details', 'ingest_date', 2, 'timestamp'),
  ('investors_details_details', 'investor_loan_id', 3, 'string'),
  ('investors_details_details', 'loan_id', 4, 'string'),
  ('investors_details_details', 'investor_id', 5, 'string'),
  ('investors_details_details', 'loan_fund_amnt', 6, 'double'),
  ('investors_details_details', 'investor_type', 7, 'string'),
  ('investors_details_details', 'age', 8, 'int'),
  ('investors_details_details', 'state', 9, 'string'),
  ('investors_details_details', 'country', 10, 'string')) AS t(table_name, column_name, position, data_type)
