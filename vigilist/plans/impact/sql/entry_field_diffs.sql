-- uses: main_group_verdicts, entity_profiles
SELECT *
FROM (
    SELECT e.entry_id,
           unnest(['address', 'country', 'id_type', 'id_number', 'dob', 'gender', 'state']) AS field,
           unnest([e.address, e.country, e.id_type, e.id_number, e.dob, e.gender, e.state]) AS list_value,
           unnest([p.address, p.country, p.id_type, p.id_number, p.dob, p.gender, coalesce(p.city, '')]) AS feed_value,
           action IS NOT NULL AS applied
    FROM main_group_verdicts v
    JOIN list_entries e ON e.list_name = 'main' AND e.entry_id = v.entry_id
    JOIN entity_profiles p USING (entity_id)
    WHERE v.group_id = 1
)
WHERE list_value IS DISTINCT FROM feed_value
