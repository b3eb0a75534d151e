-- uses: numeric_entity_refs
SELECT list_name, entry_id, entity_ref,
       CASE
           WHEN coalesce(ref_key, '') = '' THEN 'missing'
           WHEN ref_number IS NOT NULL THEN 'padded'
           ELSE 'not_integer'
       END AS problem,
       ref_number AS entity_id,
       EXISTS (FROM feed_names n WHERE n.entity_id = ref_number) AS in_feed
FROM numeric_entity_refs
WHERE (ref_key = ref_number::VARCHAR) IS NOT TRUE
