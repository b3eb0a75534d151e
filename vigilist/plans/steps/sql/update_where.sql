-- uses: reference_rollup
SELECT entity_id, refs, full_length >= 400 AS replaced FROM reference_rollup
