-- uses: keyed_entries
SELECT list_name, entry_id, 'bad_flag' AS fault FROM keyed_entries WHERE flag IS NULL OR flag NOT IN ('n', 'y')
UNION ALL
SELECT list_name, entry_id, 'active_with_deletion' FROM keyed_entries
WHERE flag = 'n' AND (deleted_by IS NOT NULL OR deleted_at IS NOT NULL OR deleted_at_utc IS NOT NULL)
UNION ALL
SELECT list_name, entry_id, 'deleted_without_stamp' FROM keyed_entries
WHERE flag = 'y' AND (deleted_by IS NULL OR deleted_at IS NULL OR deleted_at_utc IS NULL)
UNION ALL
SELECT list_name, entry_id, 'deleted_before_created' FROM keyed_entries WHERE deleted_at_utc < created_at_utc
UNION ALL
SELECT list_name, entry_id, 'local_time_as_utc' FROM keyed_entries
WHERE updated_at_utc = created_at AND updated_at_utc <> created_at_utc
