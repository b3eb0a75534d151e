SELECT message_id, client_ref, channel, created_at FROM messages WHERE created_at >= TIMESTAMP '2026-06-15'
