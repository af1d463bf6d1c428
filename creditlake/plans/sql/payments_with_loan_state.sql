-- Each payment with the newest state of its loan up to the payment's day.
WITH {cleaned}, {states},
p AS (SELECT DISTINCT * FROM c_payments)
SELECT p.latest_transaction, p.loan_id, p.last_payment_date, p.last_payment_amount, s.state, s.day AS state_since
FROM p ASOF LEFT JOIN day_states s ON p.loan_id = s.loan_id AND p.last_payment_date >= s.day
