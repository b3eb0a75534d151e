-- uses: screened_messages
SELECT message_id, client_ref, channel, created_at, matched_by,
       hit_result, detected_name, rule_id, rule_name, manual_action, screened_at
FROM screened_messages
