SELECT setting_key AS table_name
FROM sync_settings
WHERE lower(rtrim(module, ' ')) = 'table_inventory' AND regexp_matches(lower(setting_key), 'aml|screen|hit|patriot')
ORDER BY lower(setting_key)
