-- uses: main_candidates, entity_profiles
SELECT * FROM main_candidates JOIN entity_profiles USING (entity_id)
