WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS entities
    FROM (SELECT DISTINCT entity_id, lower(rtrim(list_ref, ' ')) AS title FROM feed_references)
    WHERE entity_id IS NOT NULL AND title <> ''
)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS shared, a.entities AS entities_a, b.entities AS entities_b,
       shared / (entities_a + entities_b - shared) AS jaccard
FROM named a JOIN named b ON a.entity_id = b.entity_id AND a.title < b.title
GROUP BY title_a, title_b, entities_a, entities_b
