-- uses: main_group_verdicts
SELECT group_id, entity_ref, name, action_code, TIMESTAMP '2026-07-01 00:00:00' AS action_at
FROM main_group_verdicts
WHERE group_id IN (1, 2) AND action IS NOT NULL
