-- uses: keyed_entries
SELECT list_name, group_id, month,
       count(*) FILTER (step = 1) AS added,
       count(*) FILTER (step = -1) AS removed,
       (sum(sum(step)) OVER (PARTITION BY list_name, group_id ORDER BY month))::BIGINT AS list_size
FROM (
    SELECT *, date_trunc('month', created_at_utc)::DATE AS month, 1 AS step FROM keyed_entries
    UNION ALL
    SELECT *, date_trunc('month', deleted_at_utc)::DATE, -1 FROM keyed_entries WHERE flag = 'y'
)
WHERE created_at_utc IS NOT NULL AND month IS NOT NULL
GROUP BY list_name, group_id, month
