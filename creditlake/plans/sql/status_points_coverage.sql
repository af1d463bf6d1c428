-- Per loan status value: rows and status points.
WITH {cleaned}
SELECT loan_status, count(*) AS rows,
       CASE WHEN contains(lower(loan_status), 'fully paid') THEN 800
            WHEN contains(lower(loan_status), 'current') THEN 500
            WHEN contains(lower(loan_status), 'in grace period') THEN 250
            WHEN contains(lower(loan_status), 'late (16-30 days)') OR contains(lower(loan_status), 'late (31-120)') THEN 100
            WHEN contains(lower(loan_status), 'charged off') THEN 0 END AS loan_status_pts
FROM c_loans GROUP BY loan_status
