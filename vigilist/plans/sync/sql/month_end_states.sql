-- Main group 1 before (run 0) and after each of the three month-end runs.
-- Names that are not listed yet are carried along with listed = false.
-- uses: main_eligible_names, keyed_entries
WITH RECURSIVE
snapshots AS (
    SELECT run, entity_id::VARCHAR AS ref_key, name_key, min(name) AS name, max(version) AS version
    FROM main_eligible_names
    JOIN (VALUES (1, '20260430'), (2, '20260531'), (3, '20260630')) AS runs(run, cutoff) ON version <= cutoff
    GROUP BY ALL
),
states AS (
    SELECT 0 AS run, entry_id, ref_key, name_key, entry_id IS NOT NULL AS listed, entity_ref, name, version, del_flag,
           NULL::VARCHAR AS action, NULL::VARCHAR AS old_version, NULL::VARCHAR AS new_version
    FROM (SELECT * FROM keyed_entries WHERE list_name = 'main' AND group_id = 1)
    FULL JOIN (SELECT DISTINCT ref_key, name_key FROM snapshots) USING (ref_key, name_key)
    UNION ALL
    SELECT run + 1, entry_id, ref_key, name_key, listed OR verdict IS NOT NULL,
           CASE WHEN verdict = 'insert' THEN ref_key ELSE entity_ref END,
           CASE WHEN verdict = 'insert' THEN offered_name ELSE name END,
           CASE WHEN verdict <> 'soft_delete' THEN offered_version ELSE version END,
           CASE WHEN verdict = 'soft_delete' THEN 'Y' WHEN verdict IS NOT NULL THEN 'N' ELSE del_flag END,
           verdict, version, offered_version
    FROM (
        SELECT s.*, o.name AS offered_name, o.version AS offered_version,
               CASE
                   WHEN o.run IS NULL THEN CASE WHEN lower(rtrim(del_flag, ' ')) = 'n' THEN 'soft_delete' END
                   WHEN NOT listed THEN 'insert'
                   WHEN lower(rtrim(del_flag, ' ')) = 'y' THEN 'reactivate'
                   WHEN lower(rtrim(s.version, ' ')) <> lower(rtrim(o.version, ' ')) THEN 'update'
               END AS verdict
        FROM states s
        LEFT JOIN snapshots o ON o.run = s.run + 1 AND o.ref_key = s.ref_key AND o.name_key = s.name_key
        WHERE s.run < 3
    )
)
SELECT * FROM states
