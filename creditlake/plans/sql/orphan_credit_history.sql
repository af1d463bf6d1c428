-- Credit rows whose member has no payer.
WITH {cleaned}
SELECT d.loan_id, d.member_id, d.loan_defaulter_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM c_payments p WHERE p.member_id = d.member_id) THEN 'no_payment'
            ELSE 'no_customer' END AS reason
FROM c_defaulters d
WHERE NOT EXISTS (SELECT 1 FROM c_payments p JOIN c_customers c ON p.member_id = c.member_id
                  WHERE p.member_id = d.member_id)
