-- uses: main_eligible_names
SELECT entity_id, min(name) AS name, max(version) AS version
FROM main_eligible_names
GROUP BY entity_id, name_key
