-- uses: main_judged_entries, main_new_entries
SELECT * EXCLUDE (tax_id, tax_id_code, source, action, entity_id, new_version),
       TIMESTAMP '2026-07-01 00:00:00' AS action_at
FROM (SELECT * FROM main_judged_entries UNION ALL BY NAME SELECT * FROM main_new_entries)
WHERE action IS NOT NULL
