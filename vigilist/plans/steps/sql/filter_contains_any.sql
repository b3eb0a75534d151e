SELECT message_id, client_ref, channel, created_at
FROM messages
WHERE regexp_matches(lower(payload), 'false hit|not match')
