-- uses: partial_date
SELECT * EXCLUDE (date_key),
       CASE WHEN month_part IS NOT NULL AND day_part IS NOT NULL THEN try_strptime(date_key, '%Y%m%d')::DATE END
           AS parsed
FROM partial_date
