-- Month-over-month movements: each loan's newest state at every month's end, compared with the month before.
WITH s AS (
  SELECT loan_id, state_d, CASE WHEN t = 'current' THEN 0 WHEN t = 'in grace period' THEN 1 WHEN t LIKE 'late%' THEN 2
                                WHEN t = 'fully paid' THEN 3 ELSE 4 END AS rank
  FROM (SELECT *, lower(trim(loan_status)) AS t FROM loan_states)
  WHERE loan_id <> 'null' AND state_d IS NOT NULL
    AND t IN ('current', 'in grace period', 'late (16-30 days)', 'late (31-120 days)', 'late (31-120)', 'fully paid', 'charged off', 'default')),
m AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(state_d)) FROM s), TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
e AS (SELECT m.month, s.loan_id, arg_max(s.rank, date_diff('day', DATE '1900-01-01', s.state_d) * 10 + s.rank) AS rank
      FROM m JOIN s ON s.state_d < m.month + INTERVAL 1 MONTH GROUP BY ALL),
p AS (SELECT b.month, a.rank AS f, b.rank AS t, count(*) AS loans
      FROM e a JOIN e b ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH WHERE a.rank < 3 GROUP BY ALL)
SELECT month, ['current', 'grace', 'late', 'paid', 'charged_off'][f + 1] AS from_state,
       ['current', 'grace', 'late', 'paid', 'charged_off'][t + 1] AS to_state, loans,
       loans / sum(loans) OVER (PARTITION BY month, f) AS roll_rate
FROM p
