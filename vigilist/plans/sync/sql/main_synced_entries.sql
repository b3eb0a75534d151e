-- Main entries after the sync of group 1, with the action that made them so.
-- uses: main_judged_entries, main_new_entries, entity_profiles
SELECT * EXCLUDE (action_code, entity_id, new_version)
FROM (
    SELECT * FROM main_judged_entries WHERE action IS NULL
    UNION ALL BY NAME
    SELECT * REPLACE (
        'Y' AS del_flag, 'System Admin' AS deleted_by, 'System Admin' AS del_approved_by,
        TIMESTAMP '2026-07-01 08:00:00' AS deleted_at, TIMESTAMP '2026-07-01 08:00:00' AS del_approved_at,
        TIMESTAMP '2026-07-01 00:00:00' AS deleted_at_utc
    )
    FROM main_judged_entries WHERE action = 'soft_delete'
    UNION ALL BY NAME
    SELECT e.* EXCLUDE (deleted_by, del_approved_by, deleted_at, del_approved_at, deleted_at_utc) REPLACE (
        'N' AS del_flag, 'D' AS entry_flag, new_version AS version, TIMESTAMP '2026-07-01 00:00:00' AS updated_at_utc,
        p.address AS address, coalesce(p.city, '') AS state, p.country AS country, p.id_type AS id_type,
        p.id_number AS id_number, p.dob AS dob, p.gender AS gender
    )
    FROM main_judged_entries e JOIN entity_profiles p USING (entity_id) WHERE action IN ('update', 'reactivate')
    UNION ALL BY NAME
    SELECT * FROM main_new_entries
)
