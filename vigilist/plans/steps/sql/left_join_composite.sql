SELECT entity_id, alt_id, name, version, subtype
FROM feed_names LEFT JOIN (SELECT DISTINCT * FROM feed_aliases) USING (entity_id, alt_id)
