-- Two names are one edit apart if they agree around one position, at which either may have a character or none.
-- uses: transfer_parties, keyed_entries
WITH listed AS (SELECT DISTINCT name_key FROM keyed_entries WHERE flag = 'n' AND name_key IS NOT NULL),
parties AS (
    SELECT name_key AS party_key, count(DISTINCT message_id) AS message_count, min(message_id) AS first_message_id
    FROM transfer_parties ANTI JOIN listed USING (name_key)
    GROUP BY name_key
),
cuts AS (
    SELECT text, left(text, cut) AS head, substr(text, cut + unnest([1, 2])) AS tail
    FROM (
        SELECT text, unnest(range(length(text) + 1)) AS cut
        FROM (SELECT name_key AS text FROM listed UNION SELECT party_key FROM parties)
    )
)
SELECT DISTINCT party_key, name_key, message_count, first_message_id
FROM (SELECT * FROM parties JOIN cuts ON text = party_key)
JOIN (SELECT * FROM listed JOIN cuts ON text = name_key) USING (head, tail)
