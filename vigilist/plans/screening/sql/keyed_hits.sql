-- Screening hits with the folded forms in which they are compared.
SELECT *,
       lower(rtrim(txn_ref, ' ')) AS txn_key,
       lower(rtrim(detected_name, ' ')) AS name_key,
       lower(rtrim(hit_result, ' ')) AS result,
       lower(rtrim(manual_action, ' ')) AS ruling
FROM screening_hits
