-- uses: keyed_entries
SELECT DISTINCT ON (ref_key, name_key) ref_key, name_key,
       m.entry_id AS main_entry_id, o.entry_id AS ownership_entry_id,
       m.version AS main_version, o.version AS ownership_version
FROM keyed_entries m JOIN keyed_entries o USING (ref_key, name_key, flag)
WHERE flag = 'n' AND m.list_name = 'main' AND m.group_id = 1 AND o.list_name = 'ownership' AND o.group_id = 27
ORDER BY m.entry_id, o.entry_id
