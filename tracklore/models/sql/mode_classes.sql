-- Each point's class of transport, and whether it serves for training, for testing or for neither.
-- uses: silver_traces
WITH classes (mode, actual) AS (
    VALUES ('walk', 'walk'), ('bike', 'bike'), ('bus', 'bus'), ('car', 'car'), ('taxi', 'car'),
           ('subway', 'rail'), ('train', 'rail')
)
SELECT source_file, point_index,
       CASE WHEN actual IS NULL THEN 'unlabelled'
            WHEN min(recorded_at) OVER (PARTITION BY source_file) < '2024-10-01' THEN 'train' ELSE 'test' END AS split,
       actual
FROM silver_traces LEFT JOIN classes ON mode = lower(trim(transport_mode, ' '))
