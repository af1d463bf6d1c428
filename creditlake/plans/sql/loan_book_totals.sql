-- The loan book by grade, term and newest state, for every subset of the three.
WITH {cleaned}, {states},
one AS (SELECT loan_id, any_value(term) AS term, any_value(funded_amount) AS funded_amount
        FROM (SELECT DISTINCT * FROM c_loans WHERE loan_id IS NOT NULL) GROUP BY loan_id HAVING count(*) = 1),
grades AS (SELECT loan_id, min(grade) AS grade FROM c_accounts WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(DISTINCT grade) = 1),
newest AS (SELECT loan_id, arg_max(state, day) AS state FROM day_states GROUP BY loan_id),
book AS (SELECT grade, term, state, funded_amount FROM one LEFT JOIN grades USING (loan_id) LEFT JOIN newest USING (loan_id))
SELECT ['grade,term,state', 'grade,term', 'grade,state', 'grade', 'term,state', 'term', 'state', 'all'][GROUPING(grade, term, state) + 1] AS level,
       grade, term, state, count(*) AS loans, sum(funded_amount) AS funded_total
FROM book GROUP BY CUBE (grade, term, state)
