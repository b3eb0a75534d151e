SELECT * FROM feed_aliases WHERE lower(rtrim(subtype, ' ')) IS DISTINCT FROM 'osn'
