-- uses: main_new_entries
SELECT * EXCLUDE (list_name, issued_by) FROM list_entries WHERE list_name = 'main'
UNION ALL BY NAME
SELECT * EXCLUDE (action, action_code) REPLACE ('Y' AS del_flag) FROM main_new_entries
