-- uses: ownership_judged_entries, ownership_new_entries
SELECT entry_id, entity_ref, name,
       MAP {'01': 'reactivate', '02': 'update', '03': 'soft_delete'}[action_code] AS action, action_code,
       version AS old_version, new_version
FROM ownership_judged_entries
WHERE action_code IS NOT NULL
UNION ALL
SELECT NULL, entity_ref, name, 'insert', action_code, NULL, version FROM ownership_new_entries
