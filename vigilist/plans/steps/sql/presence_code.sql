-- uses: configured_id_code
SELECT row_id, id_type, CASE WHEN rtrim(id_type, ' ') <> '' THEN (SELECT * FROM configured_id_code) END AS id_code
FROM feed_identifiers
