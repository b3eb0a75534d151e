SELECT source_table, entity_id, count(*) AS orphan_rows
FROM (
    SELECT 'feed_names' AS source_table, entity_id FROM feed_names
    UNION ALL SELECT 'feed_aliases', entity_id FROM feed_aliases
    UNION ALL SELECT 'feed_addresses', entity_id FROM feed_addresses
    UNION ALL SELECT 'feed_identifiers', entity_id FROM feed_identifiers
    UNION ALL SELECT 'feed_dates', entity_id FROM feed_dates
    UNION ALL SELECT 'feed_categories', entity_id FROM feed_categories
    UNION ALL SELECT 'feed_references', entity_id FROM feed_references
) child
WHERE NOT EXISTS (FROM feed_entities e WHERE e.entity_id = child.entity_id)
GROUP BY ALL
