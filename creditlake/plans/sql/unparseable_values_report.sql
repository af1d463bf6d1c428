-- Raw typed-text values that do not parse, with counts.
WITH v AS (
  SELECT 'term' AS column_name, term AS raw_value FROM loans
  WHERE term IS NOT NULL AND term <> 'null' AND NOT regexp_matches(replace(term, 'months', ''), '^ *[+-]?[0-9]+ *$')
  UNION ALL SELECT 'interest', interest FROM loans
  WHERE interest IS NOT NULL AND interest <> 'null' AND TRY_CAST(trim(replace(interest, '%', '')) AS FLOAT) IS NULL
  UNION ALL SELECT 'issue_date', issue_date FROM loans
  WHERE issue_date IS NOT NULL AND issue_date <> 'null' AND NOT regexp_matches(issue_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  UNION ALL SELECT 'emp_length', emp_length FROM loan_accounts
  WHERE emp_length IS NOT NULL AND emp_length NOT IN ('null', 'n/a', '< 1 year', '10+ years')
    AND NOT regexp_matches(replace(replace(emp_length, 'years', ''), 'year', ''), '^ *[+-]?[0-9]+ *$')
  UNION ALL SELECT 'age', age FROM borrower_drops
  WHERE age IS NOT NULL AND age <> 'null' AND NOT regexp_matches(age, '^ *[+-]?[0-9]+ *$'))
SELECT column_name, raw_value, count(*) AS rows FROM v GROUP BY 1, 2
