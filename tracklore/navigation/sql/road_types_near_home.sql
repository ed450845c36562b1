-- uses: driven_steps
WITH homes AS (
    SELECT user_id, first(location ORDER BY visit_count DESC, id) AS home
    FROM known_places
    WHERE regexp_full_match(label, ' *[Hh][Oo][Mm][Ee] *') AND abs(location.lat) <= 90 AND abs(location.lon) <= 180
    GROUP BY user_id
), steps AS (
    SELECT *, geometry[1].lat AS lat, geometry[1].lon AS lon,
           if(12742000 * asin(sqrt(sin(radians(lat - home.lat) / 2) ^ 2 + cos(radians(lat))
               * cos(radians(home.lat)) * sin(radians(lon - home.lon) / 2) ^ 2)) <= 1000, 'near', 'far') AS area
    FROM driven_steps JOIN homes USING (user_id)
    WHERE distance_meters > 0 AND abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT user_id, area, road_type, sum(distance_meters)::DOUBLE AS distance_m,
       distance_m / sum(distance_m) OVER (PARTITION BY user_id, area) AS distance_share
FROM steps
GROUP BY user_id, area, road_type
