-- Payer rows whose payment points differ from 500.
WITH {cleaned}, {points}
SELECT member_id, first_name, last_name, state, country, last_payment_pts, total_payment_pts
FROM payers WHERE last_payment_pts <> 500 OR total_payment_pts <> 500
