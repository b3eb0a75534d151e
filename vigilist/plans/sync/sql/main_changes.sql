-- uses: main_group_verdicts
SELECT entry_id, entity_ref, name, action, action_code, old_version, new_version
FROM main_group_verdicts
WHERE group_id = 1 AND action IS NOT NULL
