WITH ends AS (
    SELECT id, user_id, 'origin' AS side, origin_place_id AS picked, origin.lat AS lat, origin.lon AS lon FROM trips
    UNION ALL SELECT id, user_id, 'dest', dest_place_id, destination.lat, destination.lon FROM trips
), links AS (
    SELECT e.id, side, p.id AS place_id,
           CASE WHEN p.id IS DISTINCT FROM picked AND abs(e.lat) <= 90 AND abs(e.lon) <= 180
                 AND abs(location.lat) <= 90 AND abs(location.lon) <= 180
                THEN 12742000 * asin(sqrt(sin(radians(location.lat - e.lat) / 2) ^ 2 + cos(radians(e.lat))
                    * cos(radians(location.lat)) * sin(radians(location.lon - e.lon) / 2) ^ 2)) END AS distance
    FROM ends e JOIN known_places p USING (user_id)
    WHERE p.id = picked OR distance <= radius_m
    QUALIFY row_number() OVER (PARTITION BY e.id, side ORDER BY distance NULLS FIRST, p.id) = 1
)
SELECT t.id AS trip_id, user_id, o.place_id AS origin_place_id, d.place_id AS dest_place_id,
       o.distance AS origin_distance_m, d.distance AS dest_distance_m
FROM trips t
LEFT JOIN links o ON o.id = t.id AND o.side = 'origin'
LEFT JOIN links d ON d.id = t.id AND d.side = 'dest'
