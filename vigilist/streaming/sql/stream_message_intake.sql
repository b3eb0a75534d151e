SELECT created_at::DATE AS day,
       CASE
           WHEN created_at IS NULL THEN 'no_time'
           WHEN coalesce(payload, '') = '' THEN 'no_payload'
           WHEN contains(payload, '</Document>') THEN 'stored'
           ELSE 'cut_off'
       END AS status,
       count(*) AS message_count,
       coalesce(sum(length(payload)), 0)::BIGINT AS payload_chars
FROM messages
GROUP BY ALL
