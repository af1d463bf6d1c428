-- One profile row per borrower.
WITH {cleaned},
l AS (SELECT DISTINCT * FROM c_loans WHERE member_id IS NOT NULL),
b AS (SELECT member_id, count(DISTINCT loan_id) AS loans FROM l GROUP BY 1),
f AS (SELECT member_id, sum(funded_amount) AS funded_total FROM (SELECT DISTINCT member_id, loan_id, funded_amount FROM l) GROUP BY 1),
g AS (SELECT member_id, max(grade) FILTER (WHERE grade IN ('A','B','C','D','E','F','G')) AS worst_grade FROM c_accounts WHERE member_id IS NOT NULL GROUP BY 1),
h AS (SELECT member_id, max(defaulters_2yrs) AS max_delinquencies, bool_or(hardship_flag = 'Y') AS hs FROM c_defaulters WHERE member_id IS NOT NULL GROUP BY 1)
SELECT b.member_id, b.loans, f.funded_total, g.worst_grade, h.max_delinquencies, coalesce(h.hs, false) AS any_hardship
FROM b LEFT JOIN f USING (member_id) LEFT JOIN g USING (member_id) LEFT JOIN h USING (member_id)
