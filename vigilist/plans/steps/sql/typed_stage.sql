-- uses: valid_names
SELECT entity_id, name, version, NULL::VARCHAR AS address, NULL::VARCHAR AS city, NULL::VARCHAR AS country,
       NULL::VARCHAR AS id_type, NULL::VARCHAR AS id_number, NULL::VARCHAR AS dob, NULL::VARCHAR AS gender
FROM valid_names
