-- Per rule, scorecard rows where the rule gave no points.
WITH {cleaned}, {points}
SELECT rule, null_rows, (SELECT count(*) FROM financial) AS total_rows FROM (
  SELECT 'last_payment_pts' AS rule, count(*) FILTER (WHERE last_payment_pts IS NULL) AS null_rows FROM financial
  UNION ALL SELECT 'total_payment_pts', count(*) FILTER (WHERE total_payment_pts IS NULL) FROM financial
  UNION ALL SELECT 'delinq_pts', count(*) FILTER (WHERE delinq_pts IS NULL) FROM financial
  UNION ALL SELECT 'public_records_pts', count(*) FILTER (WHERE public_records_pts IS NULL) FROM financial
  UNION ALL SELECT 'public_bankruptcies_pts', count(*) FILTER (WHERE public_bankruptcies_pts IS NULL) FROM financial
  UNION ALL SELECT 'enq_pts', count(*) FILTER (WHERE enq_pts IS NULL) FROM financial
  UNION ALL SELECT 'hardship_pts', count(*) FILTER (WHERE hardship_pts IS NULL) FROM financial
  UNION ALL SELECT 'loan_status_pts', count(*) FILTER (WHERE loan_status_pts IS NULL) FROM financial
  UNION ALL SELECT 'home_pts', count(*) FILTER (WHERE home_pts IS NULL) FROM financial
  UNION ALL SELECT 'credit_limit_pts', count(*) FILTER (WHERE credit_limit_pts IS NULL) FROM financial
  UNION ALL SELECT 'grade_pts', count(*) FILTER (WHERE grade_pts IS NULL) FROM financial)
