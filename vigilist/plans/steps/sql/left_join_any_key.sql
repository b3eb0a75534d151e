-- uses: screened_messages
SELECT message_id, client_ref, origin_id, txn_ref, rule_id FROM screened_messages
