-- Each track's ends and coordinates, with a lone point listed twice.
-- uses: silver_traces
SELECT source_file, user_id, line[1][1] AS origin_lon, line[1][2] AS origin_lat, line[-1][1] AS dest_lon,
       line[-1][2] AS dest_lat, CASE WHEN len(line) = 1 THEN line || line ELSE line END AS coordinates
FROM (
    SELECT source_file, user_id, list([longitude, latitude] ORDER BY point_index) AS line
    FROM silver_traces
    GROUP BY ALL
)
