-- uses: main_candidates
SELECT entity_id,
       CASE
           WHEN entity_id NOT IN (SELECT entity_id FROM feed_entities) THEN 'missing'
           WHEN entity_id NOT IN (SELECT entity_id FROM feed_entities WHERE deleted = 0) THEN 'deleted'
           ELSE 'inactive'
       END AS reason,
       count(*) AS names, max(version) AS latest_version
FROM main_candidates
WHERE entity_id NOT IN (
    SELECT entity_id FROM feed_entities WHERE deleted = 0 AND lower(rtrim(status, ' ')) IS DISTINCT FROM 'inactive'
)
GROUP BY entity_id
