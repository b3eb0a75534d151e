WITH cells AS (
    SELECT 'feed_names' AS source_table, 'name' AS column_name, list(name) AS texts FROM feed_names
    UNION ALL SELECT 'feed_names', 'version', list(version) FROM feed_names
    UNION ALL SELECT 'feed_entities', 'gender', list(gender) FROM feed_entities
    UNION ALL SELECT 'feed_entities', 'status', list(status) FROM feed_entities
    UNION ALL SELECT 'feed_aliases', 'subtype', list(subtype) FROM feed_aliases
    UNION ALL SELECT 'feed_addresses', 'address', list(address) FROM feed_addresses
    UNION ALL SELECT 'feed_addresses', 'city', list(city) FROM feed_addresses
    UNION ALL SELECT 'feed_addresses', 'country', list(country) FROM feed_addresses
    UNION ALL SELECT 'feed_identifiers', 'id_type', list(id_type) FROM feed_identifiers
    UNION ALL SELECT 'feed_identifiers', 'id_number', list(id_number) FROM feed_identifiers
    UNION ALL SELECT 'feed_dates', 'date_type', list(date_type) FROM feed_dates
    UNION ALL SELECT 'feed_dates', 'year_part', list(year_part) FROM feed_dates
    UNION ALL SELECT 'feed_dates', 'month_part', list(month_part) FROM feed_dates
    UNION ALL SELECT 'feed_dates', 'day_part', list(day_part) FROM feed_dates
    UNION ALL SELECT 'feed_categories', 'category', list(category) FROM feed_categories
    UNION ALL SELECT 'feed_references', 'list_ref', list(list_ref) FROM feed_references
)
SELECT source_table, column_name,
       coalesce(len(texts), 0) AS row_count,
       coalesce(len([1 FOR t IN texts IF t IS NULL]), 0) AS null_count,
       coalesce(len([1 FOR t IN texts IF rtrim(t, ' ') = '']), 0) AS blank_count,
       coalesce(len(list_distinct([lower(rtrim(t, ' ')) FOR t IN texts])), 0) AS distinct_count,
       list_max([length(t) FOR t IN texts])::INTEGER AS max_length
FROM cells
