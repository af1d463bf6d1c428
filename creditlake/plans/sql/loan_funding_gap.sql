-- Loans whose stakes do not add up to the funded amount.
WITH {cleaned},
f AS (SELECT DISTINCT loan_id, funded_amount FROM (SELECT DISTINCT * FROM c_loans) WHERE loan_id IS NOT NULL AND funded_amount IS NOT NULL),
s AS (SELECT loan_id, sum(loan_fund_amnt) AS staked FROM (SELECT DISTINCT * FROM c_investors) GROUP BY 1)
SELECT f.loan_id, f.funded_amount, coalesce(s.staked, 0.0) AS staked, f.funded_amount - coalesce(s.staked, 0.0) AS gap
FROM f LEFT JOIN s ON f.loan_id = s.loan_id WHERE abs(f.funded_amount - coalesce(s.staked, 0.0)) > 0.005
