-- uses: joined_list_titles
SELECT entity_id, (skipped // 4000 + 1)::INTEGER AS piece_no, substring(titles, skipped + 1, 4000) AS piece,
       length(titles) AS text_length
FROM (SELECT *, unnest(range(0, greatest(length(titles), 1), 4000)) AS skipped FROM joined_list_titles)
