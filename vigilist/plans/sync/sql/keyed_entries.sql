-- List entries with the folded forms in which they are compared.
SELECT *,
       lower(rtrim(entity_ref, ' ')) AS ref_key,
       lower(rtrim(name, ' ')) AS name_key,
       lower(rtrim(version, ' ')) AS version_key,
       lower(rtrim(del_flag, ' ')) AS flag
FROM list_entries
