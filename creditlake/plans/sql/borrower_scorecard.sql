-- Scorecard rows with score and final grade.
WITH {cleaned}, {points}
SELECT member_id, first_name, last_name, state, country, loan_score, loan_final_grade FROM graded
