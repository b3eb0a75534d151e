-- uses: screened_messages
SELECT message_id,
       count(matched_by) AS hits,
       CASE
           WHEN hits = 0 THEN 'clear'
           WHEN bool_or(result = 'true') THEN 'true'
           WHEN count(*) FILTER (result = 'false') = hits THEN 'false'
           ELSE 'open'
       END AS outcome,
       max(screened_at) AS last_screened_at,
       bool_or(regexp_matches(lower(payload), 'false hit|not match')) IS TRUE AS has_note,
       has_note AND outcome <> 'false' AS note_conflict
FROM screened_messages
GROUP BY message_id
