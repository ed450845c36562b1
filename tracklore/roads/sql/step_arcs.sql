-- Every arc of a drawable step, with its length in radians and its initial bearing.
-- uses: drawable_steps
SELECT *, radians(a.lat) AS lat1, radians(b.lat) AS lat2, radians(b.lon - a.lon) AS span,
       2 * asin(sqrt(sin((lat2 - lat1) / 2) ^ 2 + cos(lat1) * cos(lat2) * sin(span / 2) ^ 2)) AS arc,
       atan2(sin(span) * cos(lat2), cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(span)) AS bearing
FROM (
    SELECT id AS step_id, trip_id, segment_id, unnest(geometry[:-2]) AS a, unnest(geometry[2:]) AS b
    FROM drawable_steps
)
