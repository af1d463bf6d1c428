-- Loans, funded total and mean interest per grade and term.
WITH {cleaned},
j AS (SELECT a.grade, l.term, l.loan_id, l.funded_amount, l.interest
      FROM (SELECT DISTINCT * FROM c_loans WHERE loan_id IS NOT NULL) l
      LEFT JOIN (SELECT DISTINCT * FROM c_accounts WHERE loan_id IS NOT NULL) a ON l.loan_id = a.loan_id),
n AS (SELECT grade, term, count(DISTINCT loan_id) AS loans FROM j GROUP BY 1, 2),
f AS (SELECT grade, term, sum(funded_amount) AS funded_total FROM (SELECT DISTINCT grade, term, loan_id, funded_amount FROM j) GROUP BY 1, 2),
r AS (SELECT grade, term, avg(CAST(interest AS DOUBLE)) AS avg_interest FROM (SELECT DISTINCT grade, term, loan_id, interest FROM j WHERE interest IS NOT NULL) GROUP BY 1, 2)
SELECT n.grade, n.term, n.loans, f.funded_total, r.avg_interest FROM n
LEFT JOIN f ON n.grade IS NOT DISTINCT FROM f.grade AND n.term IS NOT DISTINCT FROM f.term
LEFT JOIN r ON n.grade IS NOT DISTINCT FROM r.grade AND n.term IS NOT DISTINCT FROM r.term
