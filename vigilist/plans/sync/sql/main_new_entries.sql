-- The filled columns of the entries that the sync of main group 1 inserts.
-- uses: main_group_verdicts, entity_profiles
SELECT (SELECT coalesce(max(entry_id), 0) FROM list_entries WHERE list_name = 'main')
           + row_number() OVER (ORDER BY entity_id, name_key) AS entry_id,
       name, entity_ref, group_id, new_version AS version, 'N' AS del_flag, 'D' AS entry_flag,
       address, coalesce(city, '') AS state, country, id_type, id_number, dob, gender,
       'System Admin' AS created_by, created_by AS approved_by, created_by AS deleted_by,
       created_by AS del_approved_by,
       TIMESTAMP '2026-07-01 08:00:00' AS created_at, created_at AS approved_at, created_at AS deleted_at,
       created_at AS del_approved_at, created_at AS updated_at_utc,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at_utc, created_at_utc AS approved_at_utc,
       action, action_code
FROM main_group_verdicts JOIN entity_profiles USING (entity_id)
WHERE group_id = 1 AND action = 'insert'
