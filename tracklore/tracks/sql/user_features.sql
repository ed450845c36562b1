-- uses: silver_trips, gold_trajectories, track_behavior, infer_places
SELECT t.user_id, count(*) AS track_count, count(DISTINCT started_at::DATE) AS active_days,
       (SELECT coalesce(sum(step_distance_m), 0) FROM gold_trajectories WHERE user_id = t.user_id)
           AS clean_distance_m,
       median(duration_s) AS median_duration_s,
       sum(slight_left + turn_left + sharp_left)
           / nullif(sum(slight_left + turn_left + sharp_left + slight_right + turn_right + sharp_right), 0)
           AS left_turn_share,
       sum(u_turn)::BIGINT AS u_turns,
       (SELECT start_hour FROM track_behavior WHERE user_id = t.user_id
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS typical_hour,
       (SELECT transport_mode FROM silver_trips WHERE user_id = t.user_id AND transport_mode IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS main_mode,
       (SELECT count(*) FROM infer_places WHERE user_id = t.user_id) AS place_count
FROM silver_trips t JOIN track_behavior USING (source_file)
GROUP BY t.user_id
