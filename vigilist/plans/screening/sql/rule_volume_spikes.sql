WITH dated AS (
    SELECT rule_id, screened_at::DATE AS day FROM screening_hits WHERE rule_id IS NOT NULL AND screened_at IS NOT NULL
)
SELECT rule_id, day, hits, earlier / 14 AS baseline, hits / nullif(baseline, 0) AS ratio,
       hits >= 5 AND hits * 14 > earlier * 3 AS spike
FROM (
    SELECT rule_id, day, count(*) AS hits,
           (SELECT count(*) FROM dated e WHERE e.rule_id = d.rule_id AND d.day - e.day BETWEEN 1 AND 14) AS earlier
    FROM dated d
    WHERE day >= (SELECT min(day) + 14 FROM dated)
    GROUP BY rule_id, day
)
