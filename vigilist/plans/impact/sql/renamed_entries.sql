-- DuckDB measures edits in bytes, so each pair's characters are first respelt as single bytes.
-- uses: main_changes
SELECT DISTINCT ON (entry_id) entry_id, entity_ref, old_name, new_name, distance
FROM (
    SELECT gone.entry_id, added.entity_ref, gone.name AS old_name, added.name AS new_name,
           lower(rtrim(old_name, ' ')) AS old_key, lower(rtrim(new_name, ' ')) AS new_key,
           array_to_string(list_distinct(string_split(old_key || new_key, '')), '') AS alphabet,
           levenshtein(translate(old_key, alphabet, bytes), translate(new_key, alphabet, bytes))::INTEGER AS distance
    FROM main_changes gone
    JOIN (
        SELECT *, (SELECT string_agg(chr(range::INTEGER), '') FROM range(1, 128)) AS bytes FROM main_changes
    ) added ON rtrim(gone.entity_ref, ' ') = added.entity_ref
    WHERE gone.action = 'soft_delete' AND added.action = 'insert'
)
WHERE distance <= 2
ORDER BY distance, new_name
