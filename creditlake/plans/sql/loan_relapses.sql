-- Late, then current, then late again, with neither a payoff nor a charge-off in between.
WITH {states},
turns AS (SELECT *, lag(state) OVER (PARTITION BY loan_id ORDER BY day) AS previous FROM day_states WHERE state <> 'grace'),
starts AS (SELECT loan_id, day AS first_late FROM turns WHERE state = 'late' AND previous IS DISTINCT FROM 'late'),
recovered AS (SELECT s.loan_id, first_late, min(d.day) AS recovered FROM starts s
              JOIN day_states d ON d.loan_id = s.loan_id AND d.day > first_late AND d.state = 'current' GROUP BY ALL),
again AS (SELECT r.loan_id, first_late, recovered, min(d.day) AS late_again FROM recovered r
          JOIN day_states d ON d.loan_id = r.loan_id AND d.day > recovered AND d.state = 'late' GROUP BY ALL)
SELECT loan_id, first_late, recovered, late_again FROM again a
WHERE NOT EXISTS (SELECT 1 FROM day_states d WHERE d.loan_id = a.loan_id AND d.day > first_late AND d.day < late_again AND d.state IN ('paid', 'charged_off'))
