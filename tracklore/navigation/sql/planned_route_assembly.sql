WITH vertices AS (
    SELECT trip_id, step_index, id, unnest(geometry) AS vertex, generate_subscripts(geometry, 1) AS place
    FROM route_steps
), kept AS (
    SELECT * FROM vertices
    WHERE abs(vertex.lat) <= 90 AND abs(vertex.lon) <= 180
    QUALIFY vertex IS DISTINCT FROM lag(vertex) OVER (PARTITION BY trip_id ORDER BY step_index, id, place)
), lines AS (
    SELECT trip_id, list(vertex ORDER BY step_index, id, place) AS line FROM kept GROUP BY trip_id
)
SELECT trip_id, count(*) AS step_count, sum(distance_meters)::DECIMAL(18, 2) AS distance_meters,
       sum(duration_seconds)::BIGINT AS duration_seconds,
       list(step_index::BIGINT ORDER BY step_index) = range(count(*)) AS index_ok,
       coalesce(any_value(line), []) AS geometry
FROM route_steps LEFT JOIN lines USING (trip_id)
GROUP BY trip_id
