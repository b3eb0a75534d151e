-- uses: main_eligible_names
SELECT entity_id::VARCHAR AS ref_key, name_key, count(*) AS row_count
FROM main_eligible_names
GROUP BY ALL
HAVING row_count > 1
