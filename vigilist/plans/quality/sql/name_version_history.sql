SELECT entity_id, lower(rtrim(name, ' ')) AS name_key, version,
       (row_number() OVER in_order)::INTEGER AS version_no,
       lead(version) OVER in_order AS next_version,
       count(*) AS deliveries
FROM feed_names
WHERE entity_id IS NOT NULL AND name IS NOT NULL AND version IS NOT NULL
GROUP BY entity_id, name_key, version
WINDOW in_order AS (PARTITION BY entity_id, name_key ORDER BY version)
