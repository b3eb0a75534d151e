-- Main entries as they are before the sync of group 1, with what it does to them.
-- uses: main_group_verdicts
SELECT e.* EXCLUDE (list_name, issued_by), v.action, v.action_code, v.entity_id, v.new_version
FROM list_entries e
LEFT JOIN (SELECT * FROM main_group_verdicts WHERE group_id = 1) v USING (entry_id)
WHERE list_name = 'main'
