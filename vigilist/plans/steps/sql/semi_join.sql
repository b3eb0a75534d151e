-- uses: main_candidates
SELECT * FROM feed_addresses WHERE deleted = 0 AND entity_id IN (SELECT entity_id FROM main_candidates)
