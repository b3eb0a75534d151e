-- uses: screened_messages, message_transfers
SELECT lower(rtrim(debtor, ' ')) AS debtor_key, name_key,
       count(DISTINCT message_id) FILTER (ruling = 'not match') AS cleared_messages,
       max(t.created_at) FILTER (ruling = 'not match') AS last_cleared_at
FROM screened_messages JOIN message_transfers t USING (message_id)
WHERE debtor IS NOT NULL AND name_key IS NOT NULL
GROUP BY ALL
HAVING cleared_messages >= 2 AND count(*) FILTER (result = 'true') = 0
