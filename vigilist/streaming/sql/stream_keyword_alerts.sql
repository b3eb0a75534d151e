SELECT message_id, keyword, (len(string_split(lower(payload), keyword)) - 1)::INTEGER AS occurrences,
       client_ref, created_at
FROM (SELECT *, unnest(['false hit', 'not match']) AS keyword FROM messages)
WHERE occurrences > 0
