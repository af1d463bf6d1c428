-- The three weighted components per scorecard row.
WITH {cleaned}, {points}
SELECT * FROM components
