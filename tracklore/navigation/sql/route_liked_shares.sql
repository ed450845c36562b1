-- Each stored route's votes and their liked share, with its profile before they are set in it.
-- uses: counted_votes, finished_trips
WITH votes AS (
    SELECT user_id, origin_place_id, dest_place_id, sentiment
    FROM counted_votes JOIN finished_trips USING (trip_id, user_id)
)
SELECT id, count(sentiment) AS vote_count, avg((sentiment = 'liked')::INT) AS liked_share, behavior_profile,
       if(count(sentiment) > 0, TIMESTAMPTZ '2025-02-01 00:00:00+00', min(r.updated_at)) AS updated_at
FROM frequented_routes r LEFT JOIN votes USING (user_id, origin_place_id, dest_place_id)
GROUP BY id, behavior_profile
