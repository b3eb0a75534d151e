-- The name rows that qualify for the main list under the configured mask.
-- uses: valid_names
SELECT *
FROM valid_names
WHERE name_bits & 1 = 1
  AND strength_bits & (
      SELECT TRY_CAST(setting_value AS BIGINT)
      FROM sync_settings
      WHERE module = 'feed' AND setting_key = 'strength_mask'
  ) <> 0
