-- List entries with their entity reference read as an integer, where it is one.
-- uses: keyed_entries
SELECT *,
       CASE WHEN regexp_full_match(entity_ref, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(entity_ref) AS BIGINT) END
           AS ref_number
FROM keyed_entries
