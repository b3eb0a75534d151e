-- uses: ownership_list_sync
SELECT entry_id AS old_id,
       (SELECT max(entry_id) FROM ownership_list_sync) + row_number() OVER (ORDER BY entry_id, place) AS new_id,
       name, entity_ref, group_id, version, del_flag, keeper_ref
FROM (
    SELECT *, row_number() OVER by_seniority AS place, first_value(entity_ref) OVER by_seniority AS keeper_ref
    FROM ownership_list_sync
    WINDOW by_seniority AS (
        PARTITION BY entry_id ORDER BY created_at_utc NULLS FIRST, entity_ref NULLS FIRST, name NULLS FIRST
    )
)
WHERE place > 1
