SELECT source_table, row_id, entity_id, column_name, problem, value_length::INTEGER AS value_length
FROM (
    SELECT 'feed_names' AS source_table, NULL::BIGINT AS row_id, entity_id, 'name' AS column_name,
           'too_long' AS problem, length(name) AS value_length, 350 AS width
    FROM feed_names
    UNION ALL SELECT 'feed_names', NULL, entity_id, 'version', 'too_long', length(version), 8 FROM feed_names
    UNION ALL SELECT 'feed_addresses', row_id, entity_id, 'address', 'too_long', length(address), 400
    FROM feed_addresses
    UNION ALL SELECT 'feed_addresses', row_id, entity_id, 'city', 'cut', length(city), 100 FROM feed_addresses
    UNION ALL SELECT 'feed_addresses', row_id, entity_id, 'country', 'cut', length(country), 100 FROM feed_addresses
    UNION ALL SELECT 'feed_dates', row_id, entity_id, 'year_part', 'too_long', length(year_part), 8 FROM feed_dates
    UNION ALL SELECT 'feed_identifiers', row_id, entity_id, 'id_number', 'cut', length(id_number), 44
    FROM feed_identifiers
)
WHERE value_length > width
UNION ALL SELECT 'feed_names', NULL, entity_id, 'entity_id', 'missing', NULL FROM feed_names WHERE entity_id IS NULL
UNION ALL SELECT 'feed_names', NULL, entity_id, 'name', 'missing', NULL FROM feed_names WHERE name IS NULL
UNION ALL SELECT 'feed_names', NULL, entity_id, 'version', 'missing', NULL FROM feed_names WHERE version IS NULL
