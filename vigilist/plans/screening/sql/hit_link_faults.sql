-- uses: keyed_hits
SELECT * EXCLUDE (txn_key, name_key, result, ruling, keys_agree),
       CASE
           WHEN txn_ref IS NULL AND origin_id IS NULL THEN 'no_keys'
           WHEN ref_messages = 0 AND NOT id_found THEN 'no_message'
           WHEN ref_messages > 0 AND id_found AND NOT keys_agree THEN 'keys_disagree'
           WHEN ref_messages > 1 AND NOT id_found THEN 'ambiguous'
       END AS fault
FROM (
    SELECT *,
           (SELECT count(*) FROM messages WHERE lower(rtrim(client_ref, ' ')) = txn_key) AS ref_messages,
           EXISTS (FROM messages WHERE message_id = origin_id) AS id_found,
           EXISTS (FROM messages WHERE message_id = origin_id AND lower(rtrim(client_ref, ' ')) = txn_key) AS keys_agree
    FROM keyed_hits
)
WHERE fault IS NOT NULL
