-- uses: silver_trips
SELECT ['month_mode', 'month', NULL, 'total'][grouping(trip_month, transport_mode) + 1] AS grain,
       trip_month, transport_mode, count(*) AS trip_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(distance_m), 0) / 1000 AS distance_km, coalesce(sum(duration_s), 0) / 3600 AS duration_h
FROM (SELECT *, strftime(started_at, '%Y-%m') AS trip_month FROM silver_trips)
GROUP BY ROLLUP (trip_month, transport_mode)
