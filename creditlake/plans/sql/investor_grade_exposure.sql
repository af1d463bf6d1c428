-- Per investor and loan grade: stakes and amount staked.
WITH {cleaned},
g AS (SELECT loan_id, CASE WHEN count(DISTINCT grade) = 1 THEN min(grade) END AS grade
      FROM (SELECT DISTINCT * FROM c_accounts) WHERE loan_id IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT * FROM c_investors)
SELECT d.investor_id, g.grade, count(DISTINCT d.investor_loan_id) AS stakes, sum(d.loan_fund_amnt) AS funded_total
FROM d LEFT JOIN g ON d.loan_id = g.loan_id GROUP BY 1, 2
