-- uses: keyed_hits
SELECT if(grouping(rule_id) = 1, 'all', 'rule') AS scope, rule_id,
       count(*) AS waiting,
       count(*) FILTER (age < INTERVAL 24 HOURS) AS under_1d,
       count(*) FILTER (age >= INTERVAL 24 HOURS AND age < INTERVAL 168 HOURS) AS under_7d,
       count(*) FILTER (age >= INTERVAL 168 HOURS) AS older,
       count(*) FILTER (age IS NULL) AS undated,
       min(screened_at) AS oldest_at
FROM (SELECT *, TIMESTAMP '2026-07-01' - screened_at AS age FROM keyed_hits WHERE coalesce(ruling, '') = '')
GROUP BY ROLLUP (rule_id)
