-- uses: ownership_judged_entries, ownership_new_entries
SELECT * EXCLUDE (action_code, new_version, new_address)
FROM (
    SELECT * FROM ownership_judged_entries WHERE action_code IS NULL
    UNION ALL BY NAME
    SELECT * REPLACE (
        'Y' AS del_flag, 'System Admin' AS deleted_by, 'System Admin' AS del_approved_by,
        TIMESTAMP '2026-07-01 08:00:00' AS deleted_at, TIMESTAMP '2026-07-01 08:00:00' AS del_approved_at,
        TIMESTAMP '2026-07-01 00:00:00' AS deleted_at_utc
    )
    FROM ownership_judged_entries WHERE action_code = '03'
    UNION ALL BY NAME
    SELECT * EXCLUDE (
        country, id_type, id_number, dob, deleted_by, del_approved_by, deleted_at, del_approved_at, deleted_at_utc
    ) REPLACE (
        'N' AS del_flag, 'D' AS entry_flag, new_version AS version, new_address AS address, '' AS state,
        TIMESTAMP '2026-07-01 00:00:00' AS updated_at_utc
    )
    FROM ownership_judged_entries WHERE action_code IN ('01', '02')
    UNION ALL BY NAME
    SELECT * FROM ownership_new_entries
)
