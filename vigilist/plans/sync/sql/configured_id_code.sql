-- The code that identifiers from the feed are listed under.
SELECT min(setting_key)[:2] AS id_code
FROM sync_settings
WHERE lower(rtrim(module, ' ')) = 'id_method' AND lower(rtrim(setting_value, ' ')) = 'y'
