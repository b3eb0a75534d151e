-- Every message learns the lower ids that it can reach through the hits it shares with others.
-- uses: screened_messages
WITH RECURSIVE matches AS (
    SELECT message_id, result, min(message_id) OVER (PARTITION BY txn_key, origin_id) AS first_of_hit
    FROM screened_messages
    WHERE matched_by IS NOT NULL
),
links AS (SELECT message_id AS a, first_of_hit AS b FROM matches UNION SELECT first_of_hit, message_id FROM matches),
reach AS (
    SELECT message_id, first_of_hit AS reached FROM matches
    UNION
    SELECT b, reached FROM reach JOIN links ON a = message_id WHERE reached < b
),
members AS (SELECT message_id, min(reached) AS case_id FROM reach GROUP BY message_id)
SELECT message_id, case_id,
       count(*) OVER (PARTITION BY case_id) AS case_size,
       case_id IN (SELECT case_id FROM members JOIN matches USING (message_id) WHERE result = 'true') AS confirmed
FROM members
