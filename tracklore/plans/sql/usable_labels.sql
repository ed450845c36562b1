-- The diary rows with a readable start, and a readable or missing end.
WITH timed AS (
    SELECT *, list_transform([start_time, end_time], lambda text:
        CASE WHEN regexp_full_match(text, '\d{4}(/\d\d/|-\d\d-)\d\d \d\d:\d\d:\d\d')
             THEN try_strptime(replace(text, '/', '-'), '%Y-%m-%d %H:%M:%S') END) AS times
    FROM mode_labels
)
SELECT user_id, line_no, times[1] AS start_time, times[2] AS end_time, transport_mode
FROM timed
WHERE times[1] IS NOT NULL AND (times[2] IS NOT NULL OR timed.end_time IS NULL)
