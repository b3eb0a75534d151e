-- uses: filter_in, filter_not_equal
SELECT entity_id, name, version, category_key
FROM feed_names
JOIN (
    SELECT DISTINCT entity_id, lower(rtrim(category, ' ')) AS category_key
    FROM filter_in JOIN filter_not_equal USING (entity_id)
) USING (entity_id)
