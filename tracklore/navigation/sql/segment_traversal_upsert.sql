-- uses: driven_steps
WITH traversals AS (
    SELECT user_id, segment_id, count(*) AS added FROM driven_steps WHERE segment_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, segment_id, coalesce(signal, 'neutral') AS signal,
       coalesce(times_traversed, 0) + coalesce(added, 0) AS times_traversed,
       coalesce(times_liked, 0)::BIGINT AS times_liked, coalesce(times_disliked, 0)::BIGINT AS times_disliked,
       id IS NULL AS is_new, if(added > 0, TIMESTAMPTZ '2025-02-01 00:00:00+00', updated_at) AS updated_at
FROM road_segment_preferences FULL JOIN traversals USING (user_id, segment_id)
