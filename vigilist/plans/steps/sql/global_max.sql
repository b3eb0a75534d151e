SELECT list_name, max(entry_id) AS highest_id FROM list_entries GROUP BY list_name
