-- The details that the main list shows for each entity.
-- uses: partial_date_keys, configured_id_code
SELECT entity_id,
       CASE WHEN length(place.address) <= 400 THEN place.address END AS address,
       place.city[:100] AS city,
       place.country[:100] AS country,
       CASE WHEN rtrim(paper.id_type, ' ') <> '' THEN (SELECT id_code FROM configured_id_code) END AS id_type,
       paper.id_number[:44] AS id_number,
       birth.date_key AS dob,
       CASE WHEN person.female THEN 'F' WHEN person.male THEN 'M' END AS gender
FROM (SELECT entity_id FROM feed_names UNION SELECT entity_id FROM feed_entities)
LEFT JOIN (SELECT DISTINCT ON (entity_id) * FROM feed_addresses WHERE deleted = 0 ORDER BY row_id) place
    USING (entity_id)
LEFT JOIN (SELECT DISTINCT ON (entity_id) * FROM feed_identifiers WHERE deleted = 0 ORDER BY row_id) paper
    USING (entity_id)
LEFT JOIN (
    SELECT DISTINCT ON (entity_id) entity_id, date_key
    FROM feed_dates JOIN partial_date_keys USING (row_id, entity_id)
    WHERE deleted = 0 AND lower(rtrim(date_type, ' ')) = 'date of birth'
    ORDER BY row_id
) birth USING (entity_id)
LEFT JOIN (
    SELECT entity_id,
           bool_or(lower(rtrim(gender, ' ')) = 'female') AS female,
           bool_or(lower(rtrim(gender, ' ')) = 'male') AS male
    FROM feed_entities
    WHERE deleted = 0
    GROUP BY entity_id
) person USING (entity_id)
