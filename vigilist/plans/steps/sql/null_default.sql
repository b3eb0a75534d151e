SELECT row_id, coalesce(city, '') AS state FROM feed_addresses
