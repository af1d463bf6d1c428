-- Exact nearest-rank percentiles of the non-NULL scores.
WITH {cleaned}, {points},
ranked AS (SELECT loan_score, row_number() OVER (ORDER BY loan_score) AS rk, count(*) OVER () AS n
           FROM graded WHERE loan_score IS NOT NULL),
ps AS (SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile)
SELECT percentile, CAST(loan_score AS DOUBLE) AS score FROM ps JOIN ranked
  ON ranked.rk = greatest(CAST(ceil(percentile * n / 100.0) AS BIGINT), 1)
