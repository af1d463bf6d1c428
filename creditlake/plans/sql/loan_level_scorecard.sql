-- Per credit-history loan: score from its own rows, joined by loan.
WITH {cleaned},
cr AS (SELECT DISTINCT * FROM c_defaulters WHERE loan_id IS NOT NULL),
c1 AS (SELECT loan_id, count(*) AS n,
              CASE WHEN count(DISTINCT member_id) = 1 AND count(member_id) = count(*) THEN min(member_id) END AS member_id,
              any_value(defaulters_2yrs) AS d2, any_value(public_records) AS pr, any_value(public_record_bankruptcies) AS pb,
              any_value(enquiries_6mnths) AS eq, any_value(hardship_flag) AS hf
       FROM cr GROUP BY loan_id),
p1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY last_payment_date DESC NULLS LAST,
                                                  latest_transaction DESC NULLS LAST) AS rk
                      FROM c_payments WHERE loan_id IS NOT NULL) WHERE rk = 1),
l1 AS (SELECT loan_id, count(*) AS n, any_value(loan_status) AS loan_status, any_value(funded_amount) AS funded_amount
       FROM (SELECT DISTINCT * FROM c_loans WHERE loan_id IS NOT NULL) GROUP BY loan_id),
a1 AS (SELECT loan_id, count(*) AS n, any_value(home_ownership) AS home_ownership, any_value(grade) AS grade,
              any_value(sub_grade) AS sub_grade, any_value(total_high_credit_limit) AS lim
       FROM (SELECT DISTINCT * FROM c_accounts WHERE loan_id IS NOT NULL) GROUP BY loan_id),
pts AS (
  SELECT c1.loan_id, c1.member_id,
         (c1.n = 1 AND p1.loan_id IS NOT NULL AND l1.n = 1 AND a1.n = 1) AS usable,
         CASE WHEN CAST(p1.last_payment_amount AS DOUBLE) < 0.5 * CAST(p1.installment AS DOUBLE) THEN 100
              WHEN CAST(p1.last_payment_amount AS DOUBLE) < CAST(p1.installment AS DOUBLE) THEN 250
              WHEN CAST(p1.last_payment_amount AS DOUBLE) = CAST(p1.installment AS DOUBLE) THEN 500
              WHEN CAST(p1.last_payment_amount AS DOUBLE) <= 1.5 * CAST(p1.installment AS DOUBLE) THEN 650
              WHEN CAST(p1.last_payment_amount AS DOUBLE) > 1.5 * CAST(p1.installment AS DOUBLE) THEN 800
              ELSE 0 END AS r1,
         CASE WHEN CAST(p1.total_payment_recorded AS DOUBLE) >= 0.5 * p1.funded_amount_investor THEN 650
              WHEN CAST(p1.total_payment_recorded AS DOUBLE) > 0
                   AND CAST(p1.total_payment_recorded AS DOUBLE) < 0.5 * p1.funded_amount_investor THEN 500
              WHEN p1.total_payment_recorded = 0 OR p1.total_payment_recorded IS NULL THEN 0 END AS r2,
         CASE WHEN d2 = 0 THEN 800 WHEN d2 IN (1, 2) THEN 250 WHEN d2 BETWEEN 3 AND 5 THEN 100
              WHEN d2 > 5 OR d2 IS NULL THEN 0 END AS r3,
         CASE WHEN pr = 0 THEN 800 WHEN pr IN (1, 2) THEN 250 WHEN pr BETWEEN 3 AND 5 THEN 100
              WHEN pr > 5 OR pr IS NULL THEN 100 END AS r4,
         CASE WHEN pb = 0 THEN 800 WHEN pb IN (1, 2) THEN 250 WHEN pb BETWEEN 3 AND 5 THEN 100
              WHEN pb > 5 OR pb IS NULL THEN 0 END AS r5,
         CASE WHEN eq = 0 THEN 800 WHEN eq IN (1, 2) THEN 250 WHEN eq BETWEEN 3 AND 5 THEN 100
              WHEN eq > 5 OR eq IS NULL THEN 0 END AS r6,
         CASE WHEN hf = 'N' THEN 650 WHEN hf = 'Y' OR hf IS NULL THEN 250 END AS r7,
         CASE WHEN contains(lower(l1.loan_status), 'fully paid') THEN 800
              WHEN contains(lower(l1.loan_status), 'current') THEN 500
              WHEN contains(lower(l1.loan_status), 'in grace period') THEN 250
              WHEN contains(lower(l1.loan_status), 'late (16-30 days)')
                   OR contains(lower(l1.loan_status), 'late (31-120)') THEN 100
              WHEN contains(lower(l1.loan_status), 'charged off') THEN 0 END AS r8,
         CASE WHEN contains(lower(a1.home_ownership), 'own') THEN 800
              WHEN contains(lower(a1.home_ownership), 'rent') THEN 500
              WHEN contains(lower(a1.home_ownership), 'mortgage') THEN 250
              WHEN contains(lower(a1.home_ownership), 'any') OR a1.home_ownership IS NULL THEN 100 END AS r9,
         CASE WHEN l1.funded_amount <= 0.1 * CAST(a1.lim AS DOUBLE) THEN 800
              WHEN l1.funded_amount <= 0.2 * CAST(a1.lim AS DOUBLE) THEN 650
              WHEN l1.funded_amount <= 0.3 * CAST(a1.lim AS DOUBLE) THEN 500
              WHEN l1.funded_amount <= 0.5 * CAST(a1.lim AS DOUBLE) THEN 250
              WHEN l1.funded_amount <= 0.7 * CAST(a1.lim AS DOUBLE) THEN 100
              WHEN l1.funded_amount > 0.7 * CAST(a1.lim AS DOUBLE) THEN 0 END AS r10,
         CASE WHEN a1.grade IN ('A', 'B', 'C', 'D', 'E')
                   AND a1.sub_grade IN (a1.grade || '1', a1.grade || '2', a1.grade || '3', a1.grade || '4', a1.grade || '5')
              THEN CASE WHEN a1.sub_grade = 'E5' THEN 60
                        ELSE CAST((CASE a1.grade WHEN 'A' THEN 800 WHEN 'B' THEN 650 WHEN 'C' THEN 500
                                                 WHEN 'D' THEN 250 ELSE 100 END)
                                  * (CASE right(a1.sub_grade, 1) WHEN '1' THEN 1.0 WHEN '2' THEN 0.8
                                          WHEN '3' THEN 0.6 WHEN '4' THEN 0.4 ELSE 0.2 END) AS INTEGER) END
              WHEN a1.grade IN ('F', 'G') AND a1.sub_grade IN ('F1', 'F2', 'F3', 'F4', 'F5', 'G1', 'G2', 'G3', 'G4', 'G5')
              THEN 0 END AS r11
  FROM c1 LEFT JOIN p1 ON c1.loan_id = p1.loan_id LEFT JOIN l1 ON c1.loan_id = l1.loan_id
  LEFT JOIN a1 ON c1.loan_id = a1.loan_id),
s AS (SELECT loan_id, member_id,
             CASE WHEN usable THEN 0.20 * (r1 + r2) + 0.45 * (r3 + r4 + r5 + r6 + r7) + 0.35 * (r8 + r9 + r10 + r11) END AS loan_score
      FROM pts)
SELECT loan_id, member_id, loan_score,
       CASE WHEN loan_score > 2500 THEN 'A' WHEN loan_score > 2000 THEN 'B' WHEN loan_score > 1500 THEN 'C'
            WHEN loan_score > 1000 THEN 'D' WHEN loan_score > 750 THEN 'E' WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
FROM s
