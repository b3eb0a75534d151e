SELECT message_id, regexp_replace(client_ref, '^pacs\.008-', '', 'i') AS own_ref FROM messages
