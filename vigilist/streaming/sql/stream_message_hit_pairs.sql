-- uses: screened_messages
SELECT message_id, created_at, screened_at, rule_id, detected_name, hit_result
FROM screened_messages
WHERE screened_at BETWEEN created_at AND created_at + INTERVAL 1 HOUR
