-- uses: keyed_hits
SELECT rule_id,
       first(rule_name ORDER BY uses_of_name DESC, rule_name) AS rule_name,
       count(*) AS hits,
       count(*) FILTER (result = 'true') AS true_hits,
       count(*) FILTER (result = 'false') AS false_hits,
       hits - true_hits - false_hits AS open_hits,
       count(*) FILTER (ruling = 'not match') AS cleared,
       false_hits / nullif(true_hits + false_hits, 0) AS false_rate
FROM (SELECT *, count(rule_name) OVER (PARTITION BY rule_id, rule_name) AS uses_of_name FROM keyed_hits)
GROUP BY rule_id
