-- Each loan's state on the days on which it changed; the last one of a day counts.
day_states AS (
  SELECT loan_id, state_d AS day, max(rank) AS rank, ['current', 'grace', 'late', 'paid', 'charged_off'][max(rank) + 1] AS state
  FROM (SELECT loan_id, state_d, CASE lower(trim(loan_status))
          WHEN 'current' THEN 0 WHEN 'in grace period' THEN 1 WHEN 'late (16-30 days)' THEN 2 WHEN 'late (31-120 days)' THEN 2
          WHEN 'late (31-120)' THEN 2 WHEN 'fully paid' THEN 3 WHEN 'charged off' THEN 4 WHEN 'default' THEN 4 END AS rank
        FROM loan_states WHERE loan_id <> 'null' AND state_d IS NOT NULL)
  WHERE rank IS NOT NULL GROUP BY loan_id, state_d
)
