-- Ten investors with the largest total staked.
WITH {cleaned}, d AS (SELECT DISTINCT * FROM c_investors),
e AS (SELECT investor_id, count(DISTINCT loan_id) AS loans, sum(loan_fund_amnt) AS funded_total FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY funded_total DESC, investor_id) AS INTEGER) AS rank, investor_id, funded_total, loans
FROM e WHERE funded_total IS NOT NULL ORDER BY funded_total DESC, investor_id LIMIT 10
