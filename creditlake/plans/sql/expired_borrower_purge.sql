-- Rows per feed of the members whose loans had all closed by the end of 2019, and all other rows.
WITH {cleaned}, {states},
newest AS (SELECT loan_id, arg_max(state, day) AS state, max(day) AS day FROM day_states GROUP BY loan_id),
owned AS (SELECT member_id, loan_id FROM c_accounts UNION SELECT member_id, loan_id FROM c_loans
          UNION SELECT member_id, loan_id FROM c_payments UNION SELECT member_id, loan_id FROM c_defaulters),
pairs AS (SELECT * FROM owned WHERE member_id IS NOT NULL AND loan_id IS NOT NULL),
members AS (SELECT DISTINCT member_id FROM pairs WHERE member_id NOT IN (
              SELECT member_id FROM pairs LEFT JOIN newest USING (loan_id)
              WHERE state IS NULL OR state NOT IN ('paid', 'charged_off') OR day > DATE '2019-12-31')),
only_theirs AS (SELECT DISTINCT loan_id FROM pairs
                WHERE loan_id NOT IN (SELECT loan_id FROM pairs WHERE member_id NOT IN (SELECT member_id FROM members))),
marked AS (
  SELECT 'customers' AS feed, member_id IN (SELECT member_id FROM members) AS expired FROM c_customers
  UNION ALL SELECT 'accounts', member_id IN (SELECT member_id FROM members) FROM c_accounts
  UNION ALL SELECT 'loans', member_id IN (SELECT member_id FROM members) FROM c_loans
  UNION ALL SELECT 'payments', member_id IN (SELECT member_id FROM members) FROM c_payments
  UNION ALL SELECT 'defaulters', member_id IN (SELECT member_id FROM members) FROM c_defaulters
  UNION ALL SELECT 'investors', loan_id IN (SELECT loan_id FROM only_theirs) FROM c_investors)
SELECT feed, count(*) FILTER (expired) AS removed_rows, count(*) FILTER (expired IS NOT TRUE) AS kept_rows FROM marked GROUP BY feed
