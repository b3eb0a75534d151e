SELECT message_id, client_ref, channel, created_at FROM messages WHERE contains(lower(client_ref), 'pacs.008')
