-- uses: screened_messages, transfer_parties
SELECT a.*, transfer_no, role, party,
       -- DuckDB counts edits in bytes, so each character is first given a one-byte stand-in.
       levenshtein(translate(a.name_key, letters, stand_ins), translate(p.name_key, letters, stand_ins))::INTEGER
           AS distance,
       currency, amount
FROM (
    SELECT message_id, name_key, count(*) AS hits, count(*) FILTER (result = 'false') AS false_hits
    FROM screened_messages
    WHERE name_key IS NOT NULL
    GROUP BY ALL
) a
LEFT JOIN transfer_parties p ON p.message_id = a.message_id,
     LATERAL (SELECT array_to_string(list_distinct(string_split(a.name_key || p.name_key, '')), '') AS letters),
     (SELECT string_agg(chr(code::INTEGER), '') AS stand_ins FROM range(1, 128) codes(code))
QUALIFY row_number() OVER (PARTITION BY a.message_id, a.name_key ORDER BY distance, transfer_no, role DESC) = 1
