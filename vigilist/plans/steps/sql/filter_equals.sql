SELECT * FROM feed_dates WHERE deleted = 0 AND lower(rtrim(date_type, ' ')) = 'date of birth'
