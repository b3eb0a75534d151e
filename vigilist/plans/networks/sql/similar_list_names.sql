-- Counts the shared trigrams of every two names that have any in common.
-- uses: main_candidates
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id, name_key) AS size
    FROM (
        SELECT DISTINCT entity_id, name_key, substr(name_key, unnest(range(1, length(name_key) - 1)), 3) AS gram
        FROM (SELECT entity_id, lower(rtrim(name, ' ')) AS name_key FROM main_candidates)
    )
)
SELECT a.entity_id AS entity_a, a.name_key AS name_a, b.entity_id AS entity_b, b.name_key AS name_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.entity_id < b.entity_id
GROUP BY entity_a, name_a, entity_b, name_b, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
