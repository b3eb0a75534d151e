-- The filled columns of the entries that the ownership sync inserts.
-- uses: ownership_details, keyed_entries
SELECT d.entry_id, d.name, entity_id::VARCHAR AS entity_ref, 27::BIGINT AS group_id, d.version, d.address,
       'N' AS del_flag, 'D' AS entry_flag, 'Sanctions Control Ownership' AS source,
       '' AS state, '' AS id_number, '' AS tax_id, '' AS tax_id_code, '' AS issued_by,
       'System Admin' AS created_by, created_by AS approved_by,
       TIMESTAMP '2026-07-01 08:00:00' AS created_at, created_at AS approved_at,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at_utc, created_at_utc AS approved_at_utc,
       created_at_utc AS updated_at_utc,
       '01' AS action_code
FROM ownership_details d
ANTI JOIN (SELECT ref_key, name_key FROM keyed_entries WHERE list_name = 'ownership' AND group_id = 27)
    ON ref_key = entity_id::VARCHAR AND name_key = lower(rtrim(d.name, ' '))
