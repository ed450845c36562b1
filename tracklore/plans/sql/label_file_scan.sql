-- uses: judged_lines
SELECT user_id, line_no, first_time AS start_time, end_time, nullif(f[3], '') AS transport_mode
FROM judged_lines
WHERE is_diary AND reason IS NULL
