-- uses: bronze_ingest
WITH files AS (
    SELECT file_path, split_part(file_path, '/', 1) AS user_id,
           if(modified_at < TIMESTAMPTZ '2024-07-01 00:00:00+00', 1, 2) AS run_no
    FROM raw_files
), seen AS (
    SELECT * FROM files QUALIFY run_no = min(run_no) OVER (PARTITION BY user_id)
)
SELECT b.user_id, track.run_no, count(DISTINCT source_file) AS file_count, count(*) AS row_count,
       count(transport_mode) FILTER (diary.file_path IS NOT NULL) AS labelled_rows
FROM bronze_ingest b
JOIN seen track ON track.file_path = b.source_file
LEFT JOIN seen diary ON diary.file_path = b.user_id || '/labels.txt'
GROUP BY 1, 2
