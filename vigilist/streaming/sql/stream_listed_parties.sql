-- uses: transfer_parties, keyed_entries
SELECT message_id, name_key, list_name, count(DISTINCT entry_id) AS entries, min(entry_id) AS first_entry_id,
       p.created_at
FROM transfer_parties p JOIN keyed_entries USING (name_key)
WHERE flag = 'n'
GROUP BY ALL
