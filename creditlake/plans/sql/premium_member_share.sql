-- Distinct premium members over all records per place, in percent.
WITH totals AS (SELECT country, state, count(*) AS total_customers FROM borrowers GROUP BY 1, 2),
members AS (SELECT country, state, count(DISTINCT mem_id) AS total_members FROM borrowers
            WHERE prm_status = 'TRUE' AND mem_id IS NOT NULL GROUP BY 1, 2)
SELECT t.country, t.state,
       round(CAST(m.total_members AS DOUBLE) / CAST(t.total_customers AS DOUBLE) * 100, 2) AS member_percentage
FROM totals t JOIN members m ON t.country = m.country AND t.state = m.state
