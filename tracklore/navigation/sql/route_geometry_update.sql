-- uses: usual_route_variants, planned_route_assembly
WITH lines AS (
    SELECT user_id, origin_place_id, dest_place_id, geometry AS line
    FROM usual_route_variants JOIN planned_route_assembly ON trip_id = sample_trip_id
    WHERE len(geometry) >= 2
)
SELECT id, coalesce(line, r.geometry) AS geometry,
       if(line IS NULL, r.updated_at, TIMESTAMPTZ '2025-02-01 00:00:00+00') AS updated_at
FROM frequented_routes r LEFT JOIN lines USING (user_id, origin_place_id, dest_place_id)
