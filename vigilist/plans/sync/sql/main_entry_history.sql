-- uses: archived_changes
SELECT s.entry_id,
       row_number() OVER (PARTITION BY s.entry_id ORDER BY s.action_at NULLS LAST)::INTEGER AS state_no,
       opening.action_at AS valid_from, s.action_at AS valid_to, opening.action_code AS opening_code,
       s.name, s.entity_ref, s.group_id, s.version, s.del_flag, s.address, s.state, s.country, s.id_type, s.id_number,
       s.dob, s.gender
FROM (
    SELECT * FROM archived_changes WHERE NOT is_insert
    UNION ALL BY NAME
    SELECT * FROM list_entries WHERE list_name = 'main'
) s
ASOF LEFT JOIN archived_changes opening
    ON opening.entry_id = s.entry_id AND opening.action_at < coalesce(s.action_at, TIMESTAMP '9999-12-31')
