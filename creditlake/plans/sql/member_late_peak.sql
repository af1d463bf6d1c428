-- The most loans of a member that were late on one day: late loans are counted on every day on which one became late.
WITH {cleaned}, {states},
owner AS (SELECT loan_id, min(member_id) AS member_id FROM c_loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(DISTINCT member_id) = 1),
days AS (SELECT d.loan_id, d.day, min(n.day) AS stop FROM day_states d
         LEFT JOIN day_states n ON n.loan_id = d.loan_id AND n.day > d.day AND n.state <> 'late' WHERE d.state = 'late' GROUP BY ALL),
late AS (SELECT member_id, loan_id, min(day) AS start, stop FROM days JOIN owner USING (loan_id) GROUP BY ALL),
level AS (SELECT a.member_id, a.start, count(DISTINCT b.loan_id) AS n
          FROM late a JOIN late b ON a.member_id = b.member_id AND b.start <= a.start AND (b.stop IS NULL OR b.stop > a.start) GROUP BY ALL)
SELECT member_id, n AS peak_loans, start AS peak_day
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY n DESC, start) AS place FROM level) WHERE place = 1
