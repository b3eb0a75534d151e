-- uses: keyed_hits
SELECT date_trunc('hour', screened_at) AS hour_start, rule_id, count(*) AS hits,
       count(*) FILTER (result = 'true') AS true_hits, count(*) FILTER (result = 'false') AS false_hits
FROM keyed_hits
WHERE screened_at IS NOT NULL
GROUP BY ALL
