-- uses: keyed_hits
WITH paused AS (
    SELECT *, screened_at - lag(screened_at) OVER (PARTITION BY name_key ORDER BY screened_at) AS pause
    FROM keyed_hits
    WHERE name_key IS NOT NULL AND screened_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY name_key ORDER BY screened_at) AS burst
    FROM paused
)
SELECT name_key, min(screened_at) AS first_at, max(screened_at) AS last_at, count(*) AS hits,
       count(*) FILTER (result = 'false') AS false_hits
FROM numbered
GROUP BY name_key, burst
