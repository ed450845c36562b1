-- uses: judged_lines, label_file_scan
WITH points AS (
    SELECT * FROM judged_lines WHERE NOT is_diary AND reason IS NULL
), winners AS (
    SELECT * FROM label_file_scan QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, start_time)
)
SELECT try_cast(f[1] AS DOUBLE) AS latitude, try_cast(f[2] AS DOUBLE) AS longitude,
       try_cast(f[4] AS DOUBLE) AS altitude_feet, f[6] AS date_str, f[7] AS time_str,
       file_path AS source_file, p.user_id,
       CASE WHEN p.first_time <= l.end_time THEN l.transport_mode END AS transport_mode, p.line_no
FROM points p ASOF LEFT JOIN winners l ON p.user_id = l.user_id AND p.first_time >= l.start_time
