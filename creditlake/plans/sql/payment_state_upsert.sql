-- Newest payment row per loan.
WITH {cleaned},
r AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY last_payment_date DESC NULLS LAST,
                                   latest_transaction DESC NULLS LAST) AS rk
      FROM c_payments WHERE loan_id IS NOT NULL)
SELECT loan_id, member_id, latest_transaction, funded_amount_investor, total_payment_recorded, installment,
       last_payment_amount, last_payment_date, next_payment_date, payment_method FROM r WHERE rk = 1
