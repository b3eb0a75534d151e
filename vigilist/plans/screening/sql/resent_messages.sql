SELECT message_id,
       first_value(message_id) OVER copies AS original_id,
       (row_number() OVER copies - 1)::INTEGER AS copy_no,
       epoch_us(created_at) - epoch_us(first_value(created_at) OVER copies) AS delay_us
FROM messages
WHERE client_ref IS NOT NULL AND payload <> ''
WINDOW copies AS (PARTITION BY lower(rtrim(client_ref, ' ')), payload ORDER BY message_id)
QUALIFY copy_no > 0
