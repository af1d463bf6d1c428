-- Credit rows with their payer rows and five default-history points.
WITH {cleaned}, {points}
SELECT * FROM defaults
