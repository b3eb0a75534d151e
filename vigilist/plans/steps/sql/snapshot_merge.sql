-- uses: main_synced_entries
SELECT * FROM main_synced_entries WHERE group_id = 1
