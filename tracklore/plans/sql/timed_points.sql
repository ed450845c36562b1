-- The archived points with their time, which is null where it is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(date_str, '\d{4}-\d\d-\d\d') AND regexp_full_match(time_str, '\d\d:\d\d:\d\d')
            THEN try_strptime(date_str || time_str, '%Y-%m-%d%H:%M:%S') END AS recorded_at
FROM track_points
