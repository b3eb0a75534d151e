-- Every message with each of its hits, by the plain OR join; matched_by is null where there is none.
-- uses: keyed_hits
SELECT *,
       CASE
           WHEN txn_key = ref_key THEN if(origin_id = message_id, 'both', 'reference')
           WHEN origin_id = message_id THEN 'id'
       END AS matched_by
FROM (SELECT *, lower(rtrim(client_ref, ' ')) AS ref_key FROM messages)
LEFT JOIN keyed_hits ON txn_key = ref_key OR origin_id = message_id
