-- uses: silver_traces
SELECT source_file, arg_min(user_id, point_index) AS user_id,
       first(transport_mode ORDER BY point_index) FILTER (transport_mode IS NOT NULL) AS transport_mode,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS point_count,
       coalesce(sum(step_distance_m), 0) AS distance_m,
       date_diff('second', min(recorded_at), max(recorded_at))::DOUBLE AS duration_s
FROM silver_traces
GROUP BY source_file
