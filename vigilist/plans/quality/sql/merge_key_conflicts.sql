-- uses: keyed_entries
SELECT list_name, group_id, ref_key, name_key,
       count(*) AS entries, count(*) FILTER (flag = 'n') AS active_entries, min(entry_id) AS first_entry_id
FROM keyed_entries
WHERE group_id IS NOT NULL AND ref_key IS NOT NULL AND name_key IS NOT NULL
GROUP BY ALL
HAVING entries > 1
