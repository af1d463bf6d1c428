-- Members with two or more distinct customer keys.
WITH {cleaned}
SELECT member_id, count(DISTINCT customer_key) AS keys, count(*) AS records
FROM c_customers WHERE member_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_key) >= 2
