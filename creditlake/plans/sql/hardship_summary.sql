-- Hardship plans by type.
WITH {cleaned}, d AS (SELECT DISTINCT * FROM c_defaulters WHERE hardship_flag = 'Y')
SELECT hardship_type, count(DISTINCT loan_id) AS loans, avg(CAST(hardship_length AS DOUBLE)) AS avg_length,
       sum(CAST(hardship_amount AS DOUBLE)) AS total_amount FROM d GROUP BY 1
