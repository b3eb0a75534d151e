SELECT message_id, client_ref, channel, created_at FROM messages ORDER BY created_at DESC NULLS LAST, message_id
