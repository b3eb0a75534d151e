-- uses: month_end_states
SELECT ['20260430', '20260531', '20260630'][run] AS cutoff, entity_ref, name, action, old_version, new_version
FROM month_end_states
WHERE action IS NOT NULL
