-- Ownership entries as they are before the sync, with what it does to them.
-- uses: ownership_details, keyed_entries
SELECT e.* EXCLUDE (list_name, gender, ref_key, name_key, version_key, flag),
       CASE
           WHEN e.group_id IS DISTINCT FROM 27 THEN NULL
           WHEN d.entity_id IS NULL THEN CASE WHEN flag = 'n' THEN '03' END
           WHEN flag = 'y' THEN '01'
           WHEN version_key <> lower(rtrim(d.version, ' ')) THEN '02'
       END AS action_code,
       d.version AS new_version,
       d.address AS new_address
FROM keyed_entries e
LEFT JOIN ownership_details d ON ref_key = d.entity_id::VARCHAR AND name_key = lower(rtrim(d.name, ' '))
WHERE list_name = 'ownership'
