SELECT * FROM feed_dates WHERE month_part IS NULL OR day_part IS NULL
