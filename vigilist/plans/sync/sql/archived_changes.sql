-- One audit row for each entry and time of the archived main log.
SELECT *, coalesce(action_code = '01' AND lower(rtrim(del_flag, ' ')) = 'n', false) AS is_insert
FROM main_log_archive
WHERE entry_id IS NOT NULL AND action_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entry_id, action_at
    ORDER BY action_code NULLS FIRST, name NULLS FIRST, entity_ref NULLS FIRST, group_id NULLS FIRST,
             version NULLS FIRST, del_flag NULLS FIRST, address NULLS FIRST, state NULLS FIRST, country NULLS FIRST,
             id_type NULLS FIRST, id_number NULLS FIRST, dob NULLS FIRST, gender NULLS FIRST
) = 1
