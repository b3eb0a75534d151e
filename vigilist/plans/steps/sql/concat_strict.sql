SELECT row_id, year_part, month_part, day_part, year_part || ' ' || month_part || ' ' || day_part AS spelt
FROM feed_dates
