-- uses: place_search_results
SELECT DISTINCT response_id, result_no, split_part(place_name, ',', 1) AS primary_name,
       CASE WHEN contains(place_name, ',') THEN
           regexp_replace(place_name[strpos(place_name, ',') + 1:], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
       END AS secondary_name,
       coalesce(nullif(chosen_label, ''), primary_name) AS label
FROM place_search_results JOIN map_responses USING (response_id)
WHERE place_name IS NOT NULL
