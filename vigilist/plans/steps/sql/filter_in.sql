-- uses: ownership_labels
SELECT *
FROM feed_categories
WHERE deleted = 0 AND lower(rtrim(category, ' ')) IN (SELECT lower(label) FROM ownership_labels)
