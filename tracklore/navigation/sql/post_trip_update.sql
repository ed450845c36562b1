-- uses: place_visit_update, frequented_route_upsert, segment_traversal_upsert
WITH written (kind, user_id, tally, updated_at) AS (
    SELECT 'place', user_id, visit_count, updated_at FROM place_visit_update
    UNION ALL SELECT 'route', user_id, trip_count, updated_at FROM frequented_route_upsert
    UNION ALL SELECT 'segment', user_id, times_traversed, updated_at FROM segment_traversal_upsert
)
SELECT user_id,
       count(*) FILTER (kind = 'place') AS place_count, sum(if(kind = 'place', tally, 0))::BIGINT AS place_visits,
       count(*) FILTER (kind = 'route') AS route_count, sum(if(kind = 'route', tally, 0))::BIGINT AS route_trips,
       count(*) FILTER (kind = 'segment') AS segment_count, sum(if(kind = 'segment', tally, 0))::BIGINT AS traversals,
       count(*) FILTER (updated_at = TIMESTAMPTZ '2025-02-01 00:00:00+00') AS touched_rows
FROM written
GROUP BY user_id
