-- uses: main_group_verdicts
SELECT lower(rtrim(entity_ref, ' ')) AS ref_key, name_key, entry_id,
       CASE WHEN entry_id IS NULL THEN 'feed' WHEN entity_id IS NULL THEN 'list' ELSE 'both' END AS found_in
FROM main_group_verdicts
WHERE group_id = 1
