SELECT entity_id, address, city AS state, country, 'D' AS entry_flag FROM feed_addresses
