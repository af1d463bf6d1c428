-- Per credit-history member: rows per input and scorecard rows produced.
WITH {cleaned},
cr AS (SELECT member_id, count(*) AS n FROM c_defaulters WHERE member_id IS NOT NULL GROUP BY 1),
cu AS (SELECT member_id, count(*) AS n FROM c_customers WHERE member_id IS NOT NULL GROUP BY 1),
pa AS (SELECT member_id, count(*) AS n FROM c_payments WHERE member_id IS NOT NULL GROUP BY 1),
lo AS (SELECT member_id, count(*) AS n FROM c_loans WHERE member_id IS NOT NULL GROUP BY 1),
ac AS (SELECT member_id, count(*) AS n FROM c_accounts WHERE member_id IS NOT NULL GROUP BY 1)
SELECT cr.member_id, coalesce(cu.n, 0) AS customer_rows, coalesce(pa.n, 0) AS payment_rows, cr.n AS credit_rows,
       coalesce(lo.n, 0) AS loan_rows, coalesce(ac.n, 0) AS account_rows,
       CASE WHEN coalesce(cu.n, 0) * coalesce(pa.n, 0) = 0 THEN cr.n
            ELSE cu.n * pa.n * cr.n * greatest(coalesce(lo.n, 0), 1) * greatest(coalesce(ac.n, 0), 1) END AS scorecard_rows
FROM cr LEFT JOIN cu USING (member_id) LEFT JOIN pa USING (member_id)
LEFT JOIN lo USING (member_id) LEFT JOIN ac USING (member_id)
