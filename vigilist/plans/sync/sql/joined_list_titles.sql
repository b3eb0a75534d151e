-- Each entity's list titles as one text.
SELECT entity_id, count(list_ref) AS ref_count, string_agg(list_ref, ';' ORDER BY list_ref) AS titles
FROM feed_references
WHERE entity_id IS NOT NULL
GROUP BY entity_id
