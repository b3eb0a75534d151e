-- uses: transfer_parties, keyed_entries
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT x.name_key AS a, y.name_key AS b
    FROM transfer_parties x JOIN transfer_parties y USING (message_id, transfer_no)
),
walks AS (
    SELECT DISTINCT name_key AS party_key, 0 AS hops, name_key AS nearest_listed
    FROM transfer_parties
    WHERE name_key IN (SELECT name_key FROM keyed_entries WHERE flag = 'n')
    UNION ALL
    SELECT b, hops + 1, min(nearest_listed) FROM walks JOIN neighbours ON a = party_key WHERE hops < 4 GROUP BY b, hops
)
SELECT DISTINCT ON (party_key) * FROM walks ORDER BY hops
