WITH calls AS (
    SELECT DISTINCT response_id, (waypoint IS NOT NULL)::INT AS waypoint_count,
           nullif(CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body)
                       THEN (body -> '$.routes[0].geometry.coordinates')::DOUBLE[][] END, []) AS line
    FROM map_responses
    WHERE kind = 'directions'
), vertices AS (
    SELECT response_id, unnest(line) AS b, unnest(line[:1] || line[:-2]) AS a FROM calls
)
SELECT response_id, waypoint_count, line IS NOT NULL AS has_route, line AS coordinates,
       sum(12742000 * asin(sqrt(sin(radians(b[2] - a[2]) / 2) ^ 2
           + cos(radians(a[2])) * cos(radians(b[2])) * sin(radians(b[1] - a[1]) / 2) ^ 2))) AS length_m,
       min(b[1]) AS min_lon, min(b[2]) AS min_lat, max(b[1]) AS max_lon, max(b[2]) AS max_lat
FROM calls LEFT JOIN vertices USING (response_id)
GROUP BY ALL
