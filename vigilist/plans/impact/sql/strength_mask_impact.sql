-- uses: valid_names, keyed_entries
WITH masks AS (SELECT range::INTEGER AS mask FROM range(16)),
offered AS (
    SELECT mask, entity_id::VARCHAR AS ref_key, name_key, lower(rtrim(max(version), ' ')) AS offered_version
    FROM valid_names JOIN masks ON strength_bits & mask <> 0
    WHERE name_bits & 1 = 1
    GROUP BY ALL
),
compared AS (
    SELECT *
    FROM (SELECT *, unnest(range(16))::INTEGER AS mask FROM keyed_entries WHERE list_name = 'main' AND group_id = 1)
    FULL JOIN offered USING (mask, ref_key, name_key)
)
SELECT mask,
       count(DISTINCT (ref_key, name_key)) FILTER (offered_version IS NOT NULL) AS candidates,
       count(DISTINCT ref_key) FILTER (offered_version IS NOT NULL) AS entities,
       count(offered_version) FILTER (entry_id IS NULL) AS inserts,
       count(*) FILTER (flag IS DISTINCT FROM 'y' AND version_key <> offered_version) AS updates,
       count(offered_version) FILTER (flag = 'y') AS reactivations,
       count(*) FILTER (flag = 'n' AND offered_version IS NULL) AS soft_deletes
FROM masks LEFT JOIN compared USING (mask)
GROUP BY mask
