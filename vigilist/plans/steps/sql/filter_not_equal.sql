SELECT * FROM feed_entities WHERE lower(rtrim(status, ' ')) <> 'inactive'
