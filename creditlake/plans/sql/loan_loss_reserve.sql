-- Outstanding principal of the open loans times the share of such loans charged off within a year, by month ends.
WITH {cleaned}, {states},
one AS (SELECT loan_id, any_value(funded_amount) AS f, any_value(term) AS n, any_value(interest) AS i,
               any_value(issue_date) AS d
        FROM (SELECT DISTINCT * FROM c_loans WHERE loan_id IS NOT NULL) GROUP BY loan_id HAVING count(*) = 1),
ok AS (SELECT loan_id, f, n, CAST(i AS DOUBLE) / 1200 AS r, d FROM one
       WHERE n > 0 AND i >= 0 AND d IS NOT NULL AND f > 0),
p AS (SELECT *, CASE WHEN r = 0 THEN f / n ELSE f * r / (1 - pow(1 + r, -n)) END AS pmt FROM ok),
m AS (SELECT p.*, k FROM p, generate_series(1, p.n) AS g(k)),
b AS (SELECT *, CASE WHEN r = 0 THEN f - (k - 1) * pmt ELSE f * pow(1 + r, k - 1) - pmt * (pow(1 + r, k - 1) - 1) / r END AS prev,
                CASE WHEN r = 0 THEN f - k * pmt ELSE f * pow(1 + r, k) - pmt * (pow(1 + r, k) - 1) / r END AS bal
      FROM m),
schedule AS (SELECT loan_id, CAST(k AS INTEGER) AS payment_no, CAST(d + to_months(CAST(k AS INTEGER)) AS DATE) AS due_date,
       r * prev AS interest_due, pmt - r * prev AS principal_due, bal AS closing_balance FROM b),
grades AS (SELECT loan_id, min(grade) AS grade FROM c_accounts WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(DISTINCT grade) = 1),
ends AS (SELECT last_day(CAST(unnest(generate_series((SELECT date_trunc('month', min(day)) FROM day_states), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end),
at_end AS (SELECT month_end, loan_id, arg_max(state, day) AS state FROM ends JOIN day_states ON day <= month_end GROUP BY ALL),
seen AS (SELECT grade, state, EXISTS (SELECT 1 FROM day_states d WHERE d.loan_id = a.loan_id AND d.state = 'charged_off' AND d.day > month_end
                                        AND d.day <= last_day(CAST(date_trunc('month', month_end) + INTERVAL 12 MONTH AS DATE))) AS lost
         FROM at_end a LEFT JOIN grades USING (loan_id) WHERE state IN ('current', 'grace', 'late')),
rates AS (SELECT grade, state, avg(CAST(lost AS INTEGER)) AS loss_rate FROM seen GROUP BY ALL),
now AS (SELECT loan_id, arg_max(state, day) AS state FROM day_states WHERE day <= DATE '2026-12-31' GROUP BY loan_id),
balance AS (SELECT loan_id, coalesce(arg_max(closing_balance, payment_no) FILTER (due_date <= DATE '2026-12-31'), any_value(ok.f)) AS balance
            FROM schedule JOIN ok USING (loan_id) GROUP BY loan_id),
book AS (SELECT grade, state, count(*) AS open_loans, coalesce(sum(balance), 0) AS outstanding
         FROM now LEFT JOIN grades USING (loan_id) LEFT JOIN balance USING (loan_id) WHERE state IN ('current', 'grace', 'late') GROUP BY ALL)
SELECT b.grade, b.state, open_loans, outstanding, loss_rate, outstanding * loss_rate AS reserve
FROM book b LEFT JOIN rates r ON b.grade IS NOT DISTINCT FROM r.grade AND b.state = r.state
