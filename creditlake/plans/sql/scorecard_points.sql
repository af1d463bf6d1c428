-- The eleven rule points of the member-joined scorecard, row by row.
payers AS (
  SELECT c.member_id, c.first_name, c.last_name, c.state, c.country,
         CASE WHEN CAST(p.last_payment_amount AS DOUBLE) < 0.5 * CAST(p.installment AS DOUBLE) THEN 100
              WHEN CAST(p.last_payment_amount AS DOUBLE) < CAST(p.installment AS DOUBLE) THEN 250
              WHEN CAST(p.last_payment_amount AS DOUBLE) = CAST(p.installment AS DOUBLE) THEN 500
              WHEN CAST(p.last_payment_amount AS DOUBLE) <= 1.5 * CAST(p.installment AS DOUBLE) THEN 650
              WHEN CAST(p.last_payment_amount AS DOUBLE) > 1.5 * CAST(p.installment AS DOUBLE) THEN 800
              ELSE 0 END AS last_payment_pts,
         CASE WHEN CAST(p.total_payment_recorded AS DOUBLE) >= 0.5 * p.funded_amount_investor THEN 650
              WHEN CAST(p.total_payment_recorded AS DOUBLE) > 0
                   AND CAST(p.total_payment_recorded AS DOUBLE) < 0.5 * p.funded_amount_investor THEN 500
              WHEN p.total_payment_recorded = 0 OR p.total_payment_recorded IS NULL THEN 0
         END AS total_payment_pts
  FROM c_payments p JOIN c_customers c ON p.member_id = c.member_id
),
defaults AS (
  SELECT p.*,
         CASE WHEN d.defaulters_2yrs = 0 THEN 800 WHEN d.defaulters_2yrs IN (1, 2) THEN 250
              WHEN d.defaulters_2yrs BETWEEN 3 AND 5 THEN 100
              WHEN d.defaulters_2yrs > 5 OR d.defaulters_2yrs IS NULL THEN 0 END AS delinq_pts,
         CASE WHEN d.public_records = 0 THEN 800 WHEN d.public_records IN (1, 2) THEN 250
              WHEN d.public_records BETWEEN 3 AND 5 THEN 100
              WHEN d.public_records > 5 OR d.public_records IS NULL THEN 100 END AS public_records_pts,
         CASE WHEN d.public_record_bankruptcies = 0 THEN 800
              WHEN d.public_record_bankruptcies IN (1, 2) THEN 250
              WHEN d.public_record_bankruptcies BETWEEN 3 AND 5 THEN 100
              WHEN d.public_record_bankruptcies > 5 OR d.public_record_bankruptcies IS NULL THEN 0
         END AS public_bankruptcies_pts,
         CASE WHEN d.enquiries_6mnths = 0 THEN 800 WHEN d.enquiries_6mnths IN (1, 2) THEN 250
              WHEN d.enquiries_6mnths BETWEEN 3 AND 5 THEN 100
              WHEN d.enquiries_6mnths > 5 OR d.enquiries_6mnths IS NULL THEN 0 END AS enq_pts,
         CASE WHEN d.hardship_flag = 'N' THEN 650
              WHEN d.hardship_flag = 'Y' OR d.hardship_flag IS NULL THEN 250 END AS hardship_pts
  FROM c_defaulters d LEFT JOIN payers p ON d.member_id = p.member_id
),
financial AS (
  SELECT df.*,
         CASE WHEN contains(lower(l.loan_status), 'fully paid') THEN 800
              WHEN contains(lower(l.loan_status), 'current') THEN 500
              WHEN contains(lower(l.loan_status), 'in grace period') THEN 250
              WHEN contains(lower(l.loan_status), 'late (16-30 days)')
                   OR contains(lower(l.loan_status), 'late (31-120)') THEN 100
              WHEN contains(lower(l.loan_status), 'charged off') THEN 0 END AS loan_status_pts,
         CASE WHEN contains(lower(a.home_ownership), 'own') THEN 800
              WHEN contains(lower(a.home_ownership), 'rent') THEN 500
              WHEN contains(lower(a.home_ownership), 'mortgage') THEN 250
              WHEN contains(lower(a.home_ownership), 'any') OR a.home_ownership IS NULL THEN 100
         END AS home_pts,
         CASE WHEN l.funded_amount <= 0.1 * CAST(a.total_high_credit_limit AS DOUBLE) THEN 800
              WHEN l.funded_amount <= 0.2 * CAST(a.total_high_credit_limit AS DOUBLE) THEN 650
              WHEN l.funded_amount <= 0.3 * CAST(a.total_high_credit_limit AS DOUBLE) THEN 500
              WHEN l.funded_amount <= 0.5 * CAST(a.total_high_credit_limit AS DOUBLE) THEN 250
              WHEN l.funded_amount <= 0.7 * CAST(a.total_high_credit_limit AS DOUBLE) THEN 100
              WHEN l.funded_amount > 0.7 * CAST(a.total_high_credit_limit AS DOUBLE) THEN 0
         END AS credit_limit_pts,
         CASE WHEN a.grade IN ('A', 'B', 'C', 'D', 'E')
                   AND a.sub_grade IN (a.grade || '1', a.grade || '2', a.grade || '3', a.grade || '4', a.grade || '5')
              THEN CASE WHEN a.sub_grade = 'E5' THEN 60
                        ELSE CAST((CASE a.grade WHEN 'A' THEN 800 WHEN 'B' THEN 650 WHEN 'C' THEN 500
                                                WHEN 'D' THEN 250 ELSE 100 END)
                                  * (CASE right(a.sub_grade, 1) WHEN '1' THEN 1.0 WHEN '2' THEN 0.8
                                          WHEN '3' THEN 0.6 WHEN '4' THEN 0.4 ELSE 0.2 END) AS INTEGER) END
              WHEN a.grade IN ('F', 'G') AND a.sub_grade IN ('F1', 'F2', 'F3', 'F4', 'F5', 'G1', 'G2', 'G3', 'G4', 'G5')
              THEN 0 END AS grade_pts
  FROM defaults df
  LEFT JOIN c_loans l ON df.member_id = l.member_id
  LEFT JOIN c_accounts a ON df.member_id = a.member_id
),
components AS (
  SELECT member_id, first_name, last_name, state, country,
         0.20 * (last_payment_pts + total_payment_pts) AS payment_history_pts,
         0.45 * (delinq_pts + public_records_pts + public_bankruptcies_pts + enq_pts + hardship_pts) AS defaulters_history_pts,
         0.35 * (loan_status_pts + home_pts + credit_limit_pts + grade_pts) AS financial_health_pts
  FROM financial
),
scores AS (
  SELECT member_id, first_name, last_name, state, country,
         payment_history_pts + defaulters_history_pts + financial_health_pts AS loan_score
  FROM components
),
graded AS (
  SELECT *, CASE WHEN loan_score > 2500 THEN 'A' WHEN loan_score > 2000 THEN 'B'
                 WHEN loan_score > 1500 THEN 'C' WHEN loan_score > 1000 THEN 'D'
                 WHEN loan_score > 750 THEN 'E' WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
  FROM scores
)
