WITH RECURSIVE held AS (
    SELECT entity_id, [lower(rtrim(id_number, ' '))] AS value
    FROM feed_identifiers WHERE deleted = 0 AND regexp_matches(id_number, '[0-9]')
    UNION
    SELECT entity_id, [lower(rtrim(address, ' ')), lower(rtrim(city, ' '))]
    FROM feed_addresses WHERE deleted = 0 AND regexp_matches(address, '[0-9]') AND city IS NOT NULL
),
links AS (
    SELECT DISTINCT x.entity_id AS a, y.entity_id AS b FROM held x JOIN held y USING (value) WHERE a <> b
),
reach AS (
    SELECT a AS entity_id, a AS reached FROM links
    UNION
    SELECT entity_id, b FROM reach JOIN links ON a = reached
)
SELECT entity_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY entity_id
