-- Open loans whose newest payment state is past its next payment date.
WITH {cleaned},
r AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY last_payment_date DESC NULLS LAST,
                                   latest_transaction DESC NULLS LAST) AS rk
      FROM c_payments WHERE loan_id IS NOT NULL),
l AS (SELECT loan_id, any_value(member_id) AS member_id, any_value(loan_status) AS loan_status
      FROM (SELECT DISTINCT * FROM c_loans) WHERE loan_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT l.loan_id, l.member_id, l.loan_status, r.next_payment_date,
       CAST(DATE '2026-12-31' - r.next_payment_date AS INTEGER) AS days_overdue
FROM l JOIN r ON l.loan_id = r.loan_id AND r.rk = 1
WHERE lower(trim(l.loan_status)) IN ('current', 'in grace period', 'late (16-30 days)', 'late (31-120 days)')
  AND r.next_payment_date < DATE '2026-12-31'
