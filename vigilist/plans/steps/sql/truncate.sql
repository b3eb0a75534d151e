SELECT row_id, city[:100] AS city, country[:100] AS country FROM feed_addresses
