SELECT entity_id, name, version FROM feed_names
