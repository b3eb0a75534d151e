SELECT list_name, entry_id, TIMESTAMP '2026-07-01 08:00:00' AS run_at, TIMESTAMP '2026-07-01 00:00:00' AS run_at_utc,
       epoch_us(run_at_utc) - epoch_us(updated_at_utc) AS unchanged_us
FROM list_entries
