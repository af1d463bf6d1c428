-- Scorecard rows graded B.
WITH {cleaned}, {points}
SELECT member_id, first_name, last_name, state, country, loan_score, loan_final_grade
FROM graded WHERE loan_final_grade IN ('B')
