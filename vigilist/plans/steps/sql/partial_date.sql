-- uses: partial_date_keys
SELECT row_id, year_part, month_part, day_part, date_key FROM feed_dates JOIN partial_date_keys USING (row_id)
