-- uses: finished_trips, breadcrumb_clean
WITH points AS (
    SELECT trip_id, p.id AS place_id, point_index, radians(location.lat) AS lat1, radians(b.lat) AS lat2,
           radians(b.lon - location.lon) AS span,
           12742000 * asin(sqrt(sin((lat2 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat2) * sin(span / 2) ^ 2))
               <= radius_m AS inside,
           degrees(atan2(sin(span) * cos(lat2), cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(span)))
               AS bearing
    FROM finished_trips JOIN known_places p ON p.id = dest_place_id JOIN breadcrumb_clean b USING (trip_id)
    WHERE abs(location.lat) <= 90 AND abs(location.lon) <= 180
), crossings AS (
    SELECT * FROM points QUALIFY NOT inside AND lead(inside) OVER (PARTITION BY trip_id ORDER BY point_index)
), entries AS (
    SELECT place_id, floor((arg_max(bearing, point_index) + 382.5) / 45)::INT % 8 AS sector
    FROM crossings
    GROUP BY trip_id, place_id
)
SELECT place_id, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][sector + 1] AS side, count(*) AS entry_count,
       count(*) / sum(count(*)) OVER (PARTITION BY place_id) AS entry_share
FROM entries
GROUP BY place_id, sector
