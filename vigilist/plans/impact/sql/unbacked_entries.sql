-- uses: keyed_entries, main_candidates, ownership_candidates
SELECT list_name, entry_id, entity_ref, name, version, del_flag,
       CASE flag WHEN 'n' THEN 'soft_delete' WHEN 'y' THEN 'already_deleted' ELSE 'stuck' END AS fate
FROM keyed_entries e
WHERE (list_name = 'main' AND group_id = 1 OR list_name = 'ownership' AND group_id = 27)
  AND NOT EXISTS (
      FROM (SELECT 'main' AS list, * FROM main_candidates UNION ALL SELECT 'ownership', * FROM ownership_candidates) c
      WHERE c.list = e.list_name AND c.entity_id::VARCHAR = e.ref_key AND lower(rtrim(c.name, ' ')) = e.name_key
  )
