-- uses: configured_id_code
SELECT strength_bits, name_rows, strength_mask, strength_bits & strength_mask <> 0 AS selected, id_code
FROM (
    SELECT strength_bits, count(*) AS name_rows,
           (
               SELECT TRY_CAST(setting_value AS BIGINT)
               FROM sync_settings
               WHERE module = 'feed' AND setting_key = 'strength_mask'
           ) AS strength_mask,
           (SELECT id_code FROM configured_id_code) AS id_code
    FROM feed_names
    GROUP BY strength_bits
)
