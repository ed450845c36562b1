-- uses: silver_trips, track_moves
SELECT source_file, t.user_id, count(point_index) AS move_count,
       count(*) FILTER (abs(change) < 20) AS straight,
       count(*) FILTER (change <= -20 AND change > -45) AS slight_left,
       count(*) FILTER (change >= 20 AND change < 45) AS slight_right,
       count(*) FILTER (change <= -45 AND change > -135) AS turn_left,
       count(*) FILTER (change >= 45 AND change < 135) AS turn_right,
       count(*) FILTER (change <= -135 AND change > -170) AS sharp_left,
       count(*) FILTER (change >= 135 AND change < 170) AS sharp_right,
       count(*) FILTER (abs(change) >= 170) AS u_turn,
       arg_max(heading_deg, point_index) AS entry_heading_deg, hour(started_at)::INT AS start_hour
FROM silver_trips t LEFT JOIN track_moves USING (source_file)
GROUP BY ALL
