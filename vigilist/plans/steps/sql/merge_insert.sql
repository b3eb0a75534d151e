-- uses: main_synced_entries
SELECT * EXCLUDE (action) FROM main_synced_entries WHERE action = 'insert'
