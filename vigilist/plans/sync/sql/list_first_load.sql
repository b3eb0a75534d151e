-- uses: main_details, ownership_candidates, reference_rollup
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY entity_id, lower(rtrim(name, ' '))) AS entry_id,
       group_id, entity_id::VARCHAR AS entity_ref, name, version, address, 'N' AS del_flag
FROM (
    SELECT 'main' AS list_name, 1::BIGINT AS group_id, entity_id, name, version, address FROM main_details
    UNION ALL
    SELECT 'ownership', 27, entity_id, name, version, refs
    FROM ownership_candidates LEFT JOIN reference_rollup USING (entity_id)
)
