-- uses: keyed_hits, listing_periods
SELECT name_key, count(*) AS hits, min(screened_at) AS first_at, max(screened_at) AS last_at,
       EXISTS (FROM listing_periods p WHERE p.name_key = h.name_key) AS ever_listed
FROM keyed_hits h
WHERE name_key IS NOT NULL AND screened_at IS NOT NULL
  AND NOT EXISTS (FROM listing_periods p WHERE p.name_key = h.name_key AND starts <= screened_at AND screened_at < ends)
GROUP BY name_key
