-- uses: ownership_candidates, reference_rollup, numeric_entity_refs
SELECT *,
       coalesce(
           existing_id,
           (SELECT coalesce(max(entry_id), 0) FROM list_entries WHERE list_name = 'ownership')
               + row_number() OVER (PARTITION BY existing_id IS NULL ORDER BY entity_id, lower(rtrim(name, ' ')))
       ) AS entry_id
FROM (
    SELECT c.*, refs AS address,
           (
               SELECT min(entry_id)
               FROM numeric_entity_refs
               WHERE list_name = 'ownership' AND group_id = 27 AND flag = 'n'
                 AND ref_number = c.entity_id AND name_key = lower(rtrim(c.name, ' '))
           ) AS existing_id
    FROM ownership_candidates c LEFT JOIN reference_rollup USING (entity_id)
)
