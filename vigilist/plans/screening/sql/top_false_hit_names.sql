-- uses: keyed_hits
SELECT rule_id,
       (row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, name_key))::INTEGER AS place,
       name_key,
       count(*) AS false_hits,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_id) AS share
FROM keyed_hits
WHERE result = 'false' AND rule_id IS NOT NULL AND name_key IS NOT NULL
GROUP BY rule_id, name_key
QUALIFY place <= 10
