-- First 100 members per grade by SHA-256 of the member id.
WITH {cleaned}, {points},
m AS (SELECT DISTINCT loan_final_grade, member_id FROM graded
      WHERE member_id IS NOT NULL AND loan_final_grade IS NOT NULL),
r AS (SELECT loan_final_grade, member_id,
             row_number() OVER (PARTITION BY loan_final_grade ORDER BY sha256(member_id), member_id) AS sample_rank
      FROM m)
SELECT loan_final_grade, member_id, CAST(sample_rank AS INTEGER) AS sample_rank FROM r WHERE sample_rank <= 100
