-- Per investor: distinct stakes, loans and total staked.
WITH {cleaned}, d AS (SELECT DISTINCT * FROM c_investors)
SELECT investor_id, count(DISTINCT investor_loan_id) AS stakes, count(DISTINCT loan_id) AS loans,
       sum(loan_fund_amnt) AS funded_total FROM d GROUP BY investor_id
