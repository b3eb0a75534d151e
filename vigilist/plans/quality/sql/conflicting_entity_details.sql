-- uses: partial_date_keys
SELECT entity_id,
       count(DISTINCT nullif(lower(rtrim(address, ' ')), '')) AS addresses,
       count(DISTINCT nullif(lower(rtrim(country, ' ')), '')) AS countries,
       count(DISTINCT nullif(lower(rtrim(id_number, ' ')), '')) AS id_numbers,
       count(DISTINCT nullif(lower(rtrim(date_key, ' ')), '')) AS birth_dates
FROM (
    SELECT * FROM feed_addresses
    UNION ALL BY NAME SELECT * FROM feed_identifiers
    UNION ALL BY NAME SELECT * FROM feed_dates JOIN partial_date_keys USING (row_id, entity_id)
    WHERE lower(rtrim(date_type, ' ')) = 'date of birth'
)
WHERE deleted = 0 AND entity_id IS NOT NULL
GROUP BY entity_id
HAVING greatest(addresses, countries, id_numbers, birth_dates) > 1
