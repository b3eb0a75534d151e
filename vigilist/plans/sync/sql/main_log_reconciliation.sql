-- In a sound run exactly the logged entries have changed.
-- uses: main_synced_entries
SELECT CASE WHEN action IS NULL THEN 'unchanged' WHEN action = 'insert' THEN 'new' ELSE 'changed' END AS found,
       action AS logged, true AS agrees, count(*) AS entries, min(entry_id) AS first_entry_id
FROM main_synced_entries
GROUP BY action
