-- Distinct premium members per country and state.
SELECT country, state, count(DISTINCT mem_id) AS total_members
FROM borrowers WHERE prm_status = 'TRUE' AND mem_id IS NOT NULL GROUP BY country, state
