SELECT row_id, entity_id,
       CASE
           WHEN month_part IS NULL OR day_part IS NULL THEN CASE WHEN length(year_part) <= 8 THEN year_part END
           WHEN regexp_full_match(spelt, '[1-9][0-9]{3}/([0-9]{1,2}|[A-Za-z]+)/[0-9]{1,2}')
               THEN strftime(try_strptime(spelt, ['%Y/%m/%d', '%Y/%b/%d', '%Y/%B/%d']), '%Y%m%d')
       END AS date_key
FROM (
    SELECT *, trim(year_part, ' ') || '/' || trim(month_part, ' ') || '/' || trim(day_part, ' ') AS spelt
    FROM feed_dates
)
