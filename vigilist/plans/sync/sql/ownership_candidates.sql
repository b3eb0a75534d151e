-- uses: ownership_name_outcomes
SELECT entity_id, min(name) AS name, max(version) AS version
FROM ownership_name_outcomes
WHERE outcome = 'kept'
GROUP BY entity_id, lower(rtrim(name, ' '))
