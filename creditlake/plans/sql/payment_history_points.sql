-- Payer rows with last-payment and total-payment points.
WITH {cleaned}, {points}
SELECT member_id, first_name, last_name, state, country, last_payment_pts, total_payment_pts FROM payers
