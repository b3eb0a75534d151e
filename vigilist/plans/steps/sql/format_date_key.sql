SELECT list_name, entry_id, version, strftime(created_at_utc, '%Y%m%d') AS created_on FROM list_entries
