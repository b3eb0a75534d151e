-- uses: numeric_entity_refs
SELECT list_name, entry_id, name, entity_ref AS old_ref,
       coalesce('duplicate of ' || kept_id, ref_number::VARCHAR) AS new_ref,
       del_flag AS old_flag, if(kept_id IS NULL, del_flag, 'Y') AS new_flag, kept_id,
       if(kept_id IS NOT NULL OR flag = 'y', '03', '02') AS action_code
FROM (
    SELECT *,
           CASE WHEN name IS NOT NULL THEN nullif(first(entry_id) OVER twins, entry_id) END AS kept_id
    FROM numeric_entity_refs
    WHERE ref_number IS NOT NULL AND (list_name = 'main' AND group_id = 1 OR list_name = 'ownership' AND group_id = 27)
    WINDOW twins AS (PARTITION BY list_name, ref_number, name_key ORDER BY flag IS DISTINCT FROM 'n', entry_id)
)
WHERE kept_id IS NOT NULL OR ref_key <> ref_number::VARCHAR
