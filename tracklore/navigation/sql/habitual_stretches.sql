-- uses: driven_steps
WITH paths AS (
    SELECT user_id, trip_id, list(segment_id ORDER BY step_index, id) AS path FROM driven_steps GROUP BY ALL
), starts AS (
    SELECT *, unnest(generate_series(1, len(path))) AS first_step FROM paths
), runs AS (
    SELECT user_id, trip_id, path[first_step:unnest(generate_series(first_step + 2, len(path)))] AS run FROM starts
), habitual AS (
    SELECT user_id, array_to_string(run, '>') AS stretch, len(run)::INT AS segment_count,
           count(DISTINCT trip_id) AS trip_count
    FROM runs
    WHERE list_count(run) = len(run)
    GROUP BY ALL
    HAVING trip_count >= 3
)
SELECT * FROM habitual h
WHERE NOT EXISTS (
    SELECT 1 FROM habitual longer
    WHERE longer.user_id = h.user_id AND longer.segment_count > h.segment_count
      AND contains('>' || longer.stretch || '>', '>' || h.stretch || '>')
)
