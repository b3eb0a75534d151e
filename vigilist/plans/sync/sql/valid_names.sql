-- The name rows that meet the staging limits.
SELECT *, lower(rtrim(name, ' ')) AS name_key
FROM feed_names
WHERE entity_id IS NOT NULL AND length(name) <= 350 AND length(version) <= 8
