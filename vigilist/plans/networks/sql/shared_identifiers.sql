SELECT lower(rtrim(id_number, ' ')) AS number_key, count(DISTINCT entity_id) AS entities,
       min(entity_id) AS first_entity_id, max(entity_id) AS last_entity_id
FROM feed_identifiers
WHERE deleted = 0 AND regexp_matches(id_number, '[0-9]')
GROUP BY number_key
HAVING entities > 1
