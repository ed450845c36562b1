WITH places AS MATERIALIZED (
    SELECT id, user_id, radius_m, radians(location.lat) AS lat, radians(location.lon) AS lon
    FROM known_places
    WHERE abs(location.lat) <= 90 AND abs(location.lon) <= 180
)
SELECT a.id AS place_a, b.id AS place_b, user_id,
       12742000 * asin(sqrt(sin((b.lat - a.lat) / 2) ^ 2
           + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2)) AS distance_m
FROM places a JOIN places b USING (user_id)
WHERE a.id < b.id AND distance_m <= a.radius_m + b.radius_m
