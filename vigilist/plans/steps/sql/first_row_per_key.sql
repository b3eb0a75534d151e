SELECT DISTINCT ON (entity_id) * FROM feed_addresses WHERE deleted = 0 AND entity_id IS NOT NULL ORDER BY row_id
