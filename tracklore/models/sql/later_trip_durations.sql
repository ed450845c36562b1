-- The planned and actual seconds of the later completed trips for which both are positive.
SELECT trip_id, user_id, sum(duration_seconds)::BIGINT AS planned_s,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS actual_s
FROM trips t JOIN route_steps ON trip_id = t.id
WHERE status = 'completed' AND started_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND ended_at > started_at
GROUP BY ALL
HAVING planned_s > 0
