-- Every entry and every unmatched candidate of main groups 1 to 3, with what the sync does to it.
-- uses: main_candidates, keyed_entries
SELECT group_id, entry_id, c.entity_id, name_key,
       CASE WHEN entry_id IS NULL THEN c.ref_key ELSE e.entity_ref END AS entity_ref,
       CASE WHEN entry_id IS NULL THEN c.name ELSE e.name END AS name,
       e.version AS old_version,
       c.version AS new_version,
       flag,
       CASE
           WHEN entry_id IS NULL THEN 'insert'
           WHEN c.entity_id IS NULL THEN CASE WHEN flag = 'n' THEN 'soft_delete' END
           WHEN flag = 'y' THEN 'reactivate'
           WHEN version_key <> lower(rtrim(c.version, ' ')) THEN 'update'
       END AS action,
       MAP {'insert': '01', 'reactivate': '01', 'update': '02', 'soft_delete': '03'}[action] AS action_code
FROM (SELECT * FROM keyed_entries WHERE list_name = 'main' AND group_id IN (1, 2, 3)) e
FULL JOIN (
    SELECT *, unnest([1, 2, 3]) AS group_id, entity_id::VARCHAR AS ref_key, lower(rtrim(name, ' ')) AS name_key
    FROM main_candidates
) c USING (group_id, ref_key, name_key)
