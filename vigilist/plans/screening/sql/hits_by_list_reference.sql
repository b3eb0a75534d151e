-- uses: keyed_hits, keyed_entries
SELECT title, count(*) AS hits,
       count(*) FILTER (result = 'true') AS true_hits,
       count(*) FILTER (result = 'false') AS false_hits,
       count(DISTINCT name_key) AS names
FROM keyed_hits
JOIN (
    SELECT DISTINCT name_key, lower(rtrim(list_ref, ' ')) AS title
    FROM keyed_entries JOIN feed_references ON entity_id::VARCHAR = ref_key
) USING (name_key)
WHERE title <> ''
GROUP BY title
