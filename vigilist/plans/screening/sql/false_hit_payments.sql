-- uses: screened_messages
SELECT message_id, client_ref, channel, created_at,
       count(*) AS hits,
       count(*) FILTER (result = 'false' OR ruling = 'not match') AS false_hits,
       string_agg(DISTINCT name_key, ';' ORDER BY name_key) FILTER (result = 'false' OR ruling = 'not match')
           AS false_names
FROM screened_messages
WHERE created_at >= TIMESTAMP '2026-06-15' AND contains(lower(client_ref), 'pacs.008')
GROUP BY ALL
HAVING false_hits > 0
