-- Per loan: investors, total staked and the largest investor's share.
WITH {cleaned},
pi AS (SELECT loan_id, investor_id, sum(loan_fund_amnt) AS amt FROM (SELECT DISTINCT * FROM c_investors) GROUP BY 1, 2)
SELECT loan_id, count(DISTINCT investor_id) AS investors, sum(amt) AS staked,
       CASE WHEN sum(amt) IS NULL OR sum(amt) = 0 THEN NULL ELSE max(amt) / sum(amt) END AS top_share
FROM pi GROUP BY loan_id
