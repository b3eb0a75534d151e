SELECT client_ref, created_at, payload
FROM messages
WHERE created_at >= TIMESTAMP '2026-06-20' AND regexp_matches(lower(payload), 'false hit|not match')
ORDER BY created_at DESC
