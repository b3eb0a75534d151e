-- uses: main_judged_entries, main_new_entries
SELECT * EXCLUDE (action_code, entity_id, new_version)
FROM (SELECT * FROM main_judged_entries UNION ALL BY NAME SELECT * FROM main_new_entries)
WHERE action IS NOT NULL
