-- uses: ownership_name_outcomes
SELECT outcome, count(*) AS name_rows, count(DISTINCT entity_id) AS entities
FROM ownership_name_outcomes
GROUP BY outcome
