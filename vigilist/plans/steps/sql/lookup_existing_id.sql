-- uses: ownership_details
SELECT entity_id, name, version, existing_id FROM ownership_details
