-- uses: silver_trips, track_overlaps
WITH RECURSIVE links AS MATERIALIZED (
    SELECT file_a, file_b FROM track_overlaps WHERE user_a = user_b AND overlap >= 0.5
), reach (source_file, other) AS (
    SELECT source_file, source_file FROM silver_trips
    UNION
    SELECT source_file, file_b FROM reach JOIN links ON file_a = other
)
SELECT source_file, user_id, min(other) AS family_file, count(*) AS family_size
FROM reach JOIN silver_trips USING (source_file)
GROUP BY ALL
