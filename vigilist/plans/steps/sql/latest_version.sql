-- uses: valid_names
SELECT entity_id, min(name) AS name, max(version) AS version FROM valid_names GROUP BY entity_id, name_key
