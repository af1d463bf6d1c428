-- All eleven points per scorecard row.
WITH {cleaned}, {points}
SELECT * FROM financial
