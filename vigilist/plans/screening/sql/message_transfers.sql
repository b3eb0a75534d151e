WITH found AS (
    SELECT message_id, created_at, regexp_extract_all(payload, '(?s)<CdtTrfTxInf>.*?</CdtTrfTxInf>') AS texts
    FROM messages
),
fields AS (
    SELECT *,
           [
               CASE WHEN rtrim(raw, ' ') <> '' THEN raw.replace('&lt;', '<').replace('&gt;', '>')
                   .replace('&quot;', '"').replace('&apos;', '''').replace('&amp;', '&') END
               FOR raw IN [regexp_extract(text, '<Dbtr><Nm>([^<]*)', 1), regexp_extract(text, '<Cdtr><Nm>([^<]*)', 1)]
           ] AS parties,
           regexp_extract(text, '<IntrBkSttlmAmt([\s/][^>]*)?>([^<]*)', ['attributes', 'content']) AS money
    FROM (SELECT * EXCLUDE (texts), unnest(texts) AS text, generate_subscripts(texts, 1) AS transfer_no FROM found)
)
SELECT message_id, transfer_no::INTEGER AS transfer_no, created_at, parties[1] AS debtor, parties[2] AS creditor,
       nullif(regexp_extract(money.attributes, '\sCcy\s*=\s*("[^"]*"|''[^'']*'')', 1)[2:-2], '') AS currency,
       CASE WHEN regexp_full_match(money.content, '[0-9]{1,16}(\.[0-9]{1,2})?') AND money.attributes NOT LIKE '%/'
           THEN TRY_CAST(money.content AS DECIMAL(18, 2)) END AS amount
FROM fields
