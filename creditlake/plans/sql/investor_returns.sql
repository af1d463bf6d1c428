-- Each loan's recorded payments, split over its investors by stake.
WITH {cleaned},
s AS (SELECT DISTINCT * FROM c_investors WHERE loan_fund_amnt > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY last_payment_date DESC NULLS LAST,
                                   latest_transaction DESC NULLS LAST) AS rk
      FROM c_payments WHERE loan_id IS NOT NULL),
x AS (SELECT s.investor_id, s.loan_fund_amnt AS stake, CAST(r.total_payment_recorded AS DOUBLE) AS paid,
             sum(s.loan_fund_amnt) OVER (PARTITION BY s.loan_id) AS stakes
      FROM s LEFT JOIN r ON r.loan_id = s.loan_id AND r.rk = 1),
g AS (SELECT investor_id, coalesce(sum(stake) FILTER (WHERE paid IS NOT NULL), 0) AS staked,
             coalesce(sum(paid * stake / stakes), 0) AS received,
             coalesce(sum(stake) FILTER (WHERE paid IS NULL), 0) AS unreported
      FROM x GROUP BY investor_id)
SELECT investor_id, staked, received, CASE WHEN staked > 0 THEN received / staked END AS return_ratio, unreported FROM g
