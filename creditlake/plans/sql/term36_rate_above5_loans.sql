-- Cleaned 36-month loans with interest above 5.
WITH {cleaned}
SELECT loan_id, member_id, account_id, funded_amount, term, interest, issue_date, loan_status
FROM c_loans WHERE term = 36 AND interest > 5.0
