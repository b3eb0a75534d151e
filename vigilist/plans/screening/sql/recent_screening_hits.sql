-- uses: screened_messages
SELECT message_id, client_ref, channel, created_at, payload,
       hit_result, detected_name, rule_id, rule_name, manual_action
FROM screened_messages
WHERE created_at >= TIMESTAMP '2026-06-15' AND contains(lower(client_ref), 'pacs.008')
ORDER BY created_at DESC, message_id, hit_result NULLS FIRST, detected_name NULLS FIRST, rule_id NULLS FIRST,
         rule_name NULLS FIRST, manual_action NULLS FIRST
LIMIT 100
