-- uses: reconcile_join
SELECT found_in AS side, ref_key, name_key, entry_id FROM reconcile_join WHERE found_in <> 'both'
