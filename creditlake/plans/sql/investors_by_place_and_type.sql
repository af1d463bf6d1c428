-- Investors and stakes per country, state and type.
WITH {cleaned}, d AS (SELECT DISTINCT * FROM c_investors)
SELECT country, state, investor_type, count(DISTINCT investor_id) AS investors, count(*) AS stakes,
       sum(loan_fund_amnt) AS funded_total FROM d GROUP BY 1, 2, 3
