-- Every name row with the first rule that keeps it off the ownership list, or 'kept'.
-- uses: ownership_labels
SELECT n.*,
       CASE
           WHEN (entity_id IS NOT NULL AND length(name) <= 350 AND length(version) <= 8) IS NOT TRUE THEN 'invalid'
           WHEN entity_id NOT IN (SELECT entity_id FROM feed_entities) THEN 'no_entity'
           WHEN entity_id NOT IN (SELECT entity_id FROM feed_entities WHERE lower(rtrim(status, ' ')) <> 'inactive')
               THEN 'inactive'
           WHEN NOT EXISTS (
               FROM feed_categories c JOIN ownership_labels ON lower(rtrim(category, ' ')) = lower(label)
               WHERE c.entity_id = n.entity_id AND c.deleted = 0
           ) THEN 'no_category'
           WHEN (
               SELECT bool_and(lower(rtrim(subtype, ' ')) IS NOT DISTINCT FROM 'osn')
               FROM feed_aliases a
               WHERE a.entity_id = n.entity_id AND a.alt_id = n.alt_id
           ) THEN 'script_alias'
           ELSE 'kept'
       END AS outcome
FROM feed_names n
