-- uses: match_places
WITH points AS MATERIALIZED (
    SELECT trip_id, m.user_id, p.id AS place_id, recorded_at, radius_m, g.location AS a, p.location AS b
    FROM gps_traces g JOIN match_places m USING (trip_id) JOIN known_places p ON p.id = dest_place_id
    WHERE abs(g.location.lat) <= 90 AND abs(g.location.lon) <= 180
      AND abs(p.location.lat) <= 90 AND abs(p.location.lon) <= 180
), measured AS (
    SELECT *, 12742000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) AS distance_m
    FROM points
)
SELECT trip_id, user_id, place_id, min(recorded_at) AS arrived_at, max(recorded_at) AS last_inside_at,
       min(distance_m) AS closest_m
FROM measured
WHERE distance_m <= radius_m
GROUP BY ALL
