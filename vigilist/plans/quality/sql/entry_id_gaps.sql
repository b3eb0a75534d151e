SELECT list_name, entry_id + 1 AS gap_start,
       lead(entry_id) OVER (PARTITION BY list_name ORDER BY entry_id) - 1 AS gap_end,
       gap_end - entry_id AS missing
FROM list_entries
QUALIFY missing > 0
