-- Each entry is in force from starts up to, but not including, ends; never if ends is null.
-- uses: keyed_entries
SELECT list_name, entry_id, name_key,
       coalesce(created_at_utc, '-infinity') AS starts,
       CASE WHEN flag = 'y' THEN deleted_at_utc ELSE 'infinity' END AS ends
FROM keyed_entries
