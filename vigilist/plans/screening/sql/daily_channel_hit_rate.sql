-- uses: screened_messages
SELECT *, flagged / message_count AS hit_rate, sum(flagged) OVER week / sum(message_count) OVER week AS hit_rate_7d
FROM (
    SELECT created_at::DATE AS day, lower(rtrim(channel, ' ')) AS channel_key,
           count(DISTINCT message_id) AS message_count,
           count(DISTINCT message_id) FILTER (matched_by IS NOT NULL) AS flagged
    FROM screened_messages
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY channel_key ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
