-- Per investor and loan issue month: distinct stakes and amount staked.
WITH {cleaned},
m AS (SELECT loan_id, CASE WHEN count(DISTINCT date_trunc('month', issue_date)) = 1
                                AND count(issue_date) = count(*)
                           THEN CAST(min(date_trunc('month', issue_date)) AS DATE) END AS issue_month
      FROM c_loans WHERE loan_id IS NOT NULL GROUP BY loan_id),
d AS (SELECT DISTINCT * FROM c_investors)
SELECT d.investor_id, m.issue_month, count(DISTINCT d.investor_loan_id) AS stakes,
       sum(d.loan_fund_amnt) AS funded_total
FROM d LEFT JOIN m ON d.loan_id = m.loan_id GROUP BY 1, 2
