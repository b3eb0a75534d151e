-- uses: archived_changes, transfer_parties, keyed_hits
SELECT entry_id, name, removed_at, restored_at, message_id, created_at, transfers, flagged
FROM (
    SELECT entry_id, name, action_at AS removed_at, lead(action_at) OVER in_time AS restored_at
    FROM archived_changes
    WINDOW in_time AS (PARTITION BY entry_id ORDER BY action_at)
    QUALIFY action_code = '03' AND lead(action_code) OVER in_time = '01'
) gaps
LEFT JOIN (
    SELECT message_id, name_key, created_at, transfers,
           EXISTS (
               FROM keyed_hits hit
               WHERE hit.name_key = named.name_key
                 AND (txn_key = lower(rtrim(client_ref, ' ')) OR origin_id = message_id)
           ) AS flagged
    FROM (
        SELECT message_id, name_key, count(DISTINCT transfer_no) AS transfers FROM transfer_parties GROUP BY ALL
    ) named
    JOIN messages USING (message_id)
) ON name_key = lower(rtrim(name, ' ')) AND removed_at <= created_at AND created_at < restored_at
