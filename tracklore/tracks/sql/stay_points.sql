-- uses: silver_traces
WITH RECURSIVE runs AS (
    SELECT source_file, a.point_index AS anchor_index, a.user_id, a.latitude, a.longitude,
           a.recorded_at AS arrived_at,
           coalesce(min(b.point_index) FILTER (
               12742000 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2 + cos(radians(a.latitude))
                   * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)) > 50
           ) - 1, max(b.point_index)) AS last_index
    FROM silver_traces a JOIN silver_traces b USING (source_file)
    WHERE b.point_index >= a.point_index
    GROUP BY ALL
), long_runs AS MATERIALIZED (
    SELECT r.*, p.recorded_at AS left_at, last_index - anchor_index + 1 AS point_count
    FROM runs r JOIN silver_traces p ON p.source_file = r.source_file AND p.point_index = r.last_index
    WHERE p.recorded_at >= arrived_at + INTERVAL 1200 SECOND
), stays (source_file, anchor_index) AS (
    SELECT source_file, min(anchor_index) FROM long_runs GROUP BY source_file
    UNION
    SELECT s.source_file, min(later.anchor_index)
    FROM stays s
    JOIN long_runs own USING (source_file, anchor_index)
    JOIN long_runs later ON later.source_file = s.source_file AND later.anchor_index > own.last_index
    GROUP BY s.source_file
)
SELECT long_runs.* EXCLUDE (last_index) FROM long_runs JOIN stays USING (source_file, anchor_index)
