-- uses: finished_trips
WITH cells AS (
    SELECT t.user_id, floor(destination.lat * 1000 + 0.5)::BIGINT AS cell_y,
           floor(destination.lon * 1000 + 0.5)::BIGINT AS cell_x,
           avg(destination.lon) AS lon, avg(destination.lat) AS lat
    FROM finished_trips f JOIN trips t ON id = trip_id
    WHERE f.dest_place_id IS NULL AND abs(destination.lat) <= 90 AND abs(destination.lon) <= 180
    GROUP BY ALL
    HAVING count(*) >= 3
), named AS (
    SELECT *, md5(to_json(['known_places', user_id, cell_y::VARCHAR, cell_x::VARCHAR])) AS hex FROM cells
)
SELECT user_id, cell_y, cell_x,
       concat_ws('-', hex[1:8], hex[9:12], '3' || hex[14:16], '8' || hex[18:20], hex[21:32]) AS id,
       'Inferred' AS label, lon, lat, 50::DECIMAL(7, 2) AS radius_m, 0 AS visit_count,
       NULL::TIMESTAMPTZ AS last_visited, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS created_at,
       created_at AS updated_at
FROM named
