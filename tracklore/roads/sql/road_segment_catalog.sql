-- uses: typed_steps, drawable_steps, step_arcs
WITH lines AS (
    SELECT segment_id, geometry, (SELECT 6371000 * sum(arc) FROM step_arcs WHERE step_id = id) AS length_m
    FROM drawable_steps
    QUALIFY id = min(id) OVER (PARTITION BY segment_id)
)
SELECT s.segment_id, count(*) AS step_count, count(DISTINCT trip_id) AS trip_count,
       any_value(lines.geometry) AS geometry, any_value(length_m) AS length_m,
       (SELECT road_type FROM typed_steps WHERE segment_id = s.segment_id AND road_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS road_type
FROM route_steps s LEFT JOIN lines USING (segment_id)
WHERE s.segment_id IS NOT NULL
GROUP BY s.segment_id
