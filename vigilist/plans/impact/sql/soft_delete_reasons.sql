-- uses: main_changes, keyed_entries
SELECT entry_id, entity_ref, name,
       CASE
           WHEN lower(rtrim(entry_flag, ' ')) = 'm' THEN 'hand_entered'
           WHEN NOT EXISTS (FROM feed_names WHERE entity_id::VARCHAR = ref_key) THEN 'entity_not_in_feed'
           WHEN NOT EXISTS (
               FROM feed_names n WHERE entity_id::VARCHAR = ref_key AND lower(rtrim(n.name, ' ')) = name_key
           ) THEN 'name_not_in_feed'
           ELSE 'not_eligible'
       END AS reason
FROM keyed_entries
WHERE list_name = 'main' AND entry_id IN (SELECT entry_id FROM main_changes WHERE action = 'soft_delete')
