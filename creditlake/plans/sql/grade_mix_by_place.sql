-- Scorecard rows and mean score per country, state and grade.
WITH {cleaned}, {points}
SELECT country, state, loan_final_grade, count(*) AS rows, avg(CAST(loan_score AS DOUBLE)) AS avg_score
FROM graded GROUP BY country, state, loan_final_grade
