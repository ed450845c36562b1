-- uses: counted_votes
WITH votes AS (
    SELECT user_id, segment_id, count(*) FILTER (sentiment = 'liked') AS likes,
           count(*) FILTER (sentiment = 'disliked') AS dislikes
    FROM counted_votes
    WHERE segment_id IS NOT NULL
    GROUP BY ALL
), merged AS (
    SELECT *, coalesce(times_liked, 0) + coalesce(likes, 0) AS liked,
           coalesce(times_disliked, 0) + coalesce(dislikes, 0) AS disliked
    FROM road_segment_preferences FULL JOIN votes USING (user_id, segment_id)
)
SELECT user_id, segment_id,
       if(likes IS NULL, signal, ['negative', 'neutral', 'positive'][sign(liked - disliked) + 2]) AS signal,
       coalesce(times_traversed, 0)::BIGINT AS times_traversed, liked AS times_liked, disliked AS times_disliked,
       if(likes IS NULL, updated_at, TIMESTAMPTZ '2025-02-01 00:00:00+00') AS updated_at
FROM merged
