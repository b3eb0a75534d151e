-- uses: joined_list_titles
SELECT entity_id, ref_count,
       length(rtrim(titles, ' ')) AS full_length,
       CASE WHEN full_length >= 400 THEN 'See the source feed' ELSE titles END AS refs
FROM joined_list_titles
