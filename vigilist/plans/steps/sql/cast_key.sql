-- uses: numeric_entity_refs
SELECT list_name, entry_id, entity_ref, ref_number AS entity_id, ref_number::VARCHAR AS plain_ref
FROM numeric_entity_refs
