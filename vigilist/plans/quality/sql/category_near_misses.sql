-- uses: ownership_labels
WITH live AS (
    SELECT entity_id, lower(rtrim(category, ' ')) AS category_key, label, category_key = lower(label) AS accepted
    FROM feed_categories
    JOIN ownership_labels
        ON regexp_replace(lower(category), '[^a-z]', '', 'g') = regexp_replace(lower(label), '[^a-z]', '', 'g')
    WHERE deleted = 0 AND entity_id IS NOT NULL
)
SELECT category_key, label AS intended, count(*) AS row_count, count(DISTINCT entity_id) AS entities,
       count(DISTINCT entity_id) FILTER (entity_id NOT IN (SELECT entity_id FROM live WHERE accepted)) AS entities_lost
FROM live
WHERE NOT accepted
GROUP BY category_key, label
