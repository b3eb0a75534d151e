-- uses: entity_profiles
SELECT entity_id, status, address, city, country, id_type, id_number, dob
FROM feed_entities LEFT JOIN entity_profiles USING (entity_id)
