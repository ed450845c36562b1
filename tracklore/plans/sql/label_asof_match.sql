-- uses: timed_points, usable_labels
WITH winners AS (
    SELECT * FROM usable_labels QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, start_time)
)
SELECT source_file, p.line_no, p.user_id, recorded_at, l.line_no AS label_line_no,
       CASE WHEN recorded_at <= end_time THEN transport_mode END AS transport_mode
FROM timed_points p ASOF LEFT JOIN winners l ON p.user_id = l.user_id AND p.recorded_at >= l.start_time
