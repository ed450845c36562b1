-- uses: driven_steps
WITH choices AS (
    SELECT user_id, segment_id AS from_segment,
           lead(segment_id) OVER (PARTITION BY trip_id ORDER BY step_index, id) AS to_segment
    FROM driven_steps
)
SELECT *, count(*) AS choice_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id, from_segment) AS user_share,
       sum(count(*)) OVER (PARTITION BY from_segment, to_segment)
           / sum(count(*)) OVER (PARTITION BY from_segment) AS crowd_share
FROM choices
WHERE from_segment IS NOT NULL AND to_segment IS NOT NULL
GROUP BY user_id, from_segment, to_segment
