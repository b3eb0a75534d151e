-- uses: screened_messages, transfer_parties, listing_periods
SELECT message_id, name_key, created_at, count(DISTINCT (list_name, entry_id)) AS entries
FROM transfer_parties JOIN listing_periods USING (name_key)
WHERE starts <= created_at AND created_at < ends
  AND message_id IN (SELECT message_id FROM screened_messages WHERE matched_by IS NULL)
GROUP BY ALL
