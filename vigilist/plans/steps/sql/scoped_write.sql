-- uses: main_list_sync
SELECT *, group_id IS NOT DISTINCT FROM 1 AS rewritten FROM main_list_sync
