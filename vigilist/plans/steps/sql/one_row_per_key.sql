SELECT DISTINCT ON (entity_id) entity_id, code AS gender
FROM (SELECT *, MAP {'male': 'M', 'female': 'F'}[lower(rtrim(gender, ' '))] AS code FROM feed_entities)
WHERE deleted = 0
ORDER BY code NULLS LAST
