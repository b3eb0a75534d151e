-- uses: ownership_details
SELECT entity_id, name, version, entry_id FROM ownership_details
