-- One row per transfer and named party.
-- uses: message_transfers
SELECT *, lower(rtrim(party, ' ')) AS name_key
FROM (SELECT *, unnest(['debtor', 'creditor']) AS role, unnest([debtor, creditor]) AS party FROM message_transfers)
WHERE party IS NOT NULL
