-- Loans by the feeds that know them, and how many have different members.
WITH {cleaned},
r AS (SELECT loan_id, member_id, 1 AS f FROM c_loans UNION ALL SELECT loan_id, member_id, 2 FROM c_accounts
      UNION ALL SELECT loan_id, member_id, 3 FROM c_payments UNION ALL SELECT loan_id, member_id, 4 FROM c_defaulters
      UNION ALL SELECT loan_id, NULL, 5 FROM c_investors),
g AS (SELECT bool_or(f = 1) AS in_loans, bool_or(f = 2) AS in_accounts, bool_or(f = 3) AS in_payments,
             bool_or(f = 4) AS in_credit_history, bool_or(f = 5) AS in_investors, count(DISTINCT member_id) AS members
      FROM r WHERE loan_id IS NOT NULL GROUP BY loan_id)
SELECT in_loans, in_accounts, in_payments, in_credit_history, in_investors, count(*) AS loans,
       count(*) FILTER (WHERE members > 1) AS member_conflicts
FROM g GROUP BY ALL
