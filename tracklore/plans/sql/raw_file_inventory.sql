WITH files AS (
    SELECT *, regexp_full_match(file_path, '[^/]+/Trajectory/[^/]*\.plt') AS is_track,
           regexp_full_match(file_path, '[^/]+/labels\.txt') AS is_diary
    FROM raw_files
    WHERE contains(file_path, '/')
)
SELECT split_part(file_path, '/', 1) AS user_id, count(*) FILTER (is_track) AS track_files,
       bool_or(is_diary) AS has_labels, count(*) FILTER (NOT is_track AND NOT is_diary) AS other_files,
       sum(if(is_track, strlen(file_text), 0))::BIGINT AS track_bytes, max(modified_at) AS last_modified
FROM files
GROUP BY 1
