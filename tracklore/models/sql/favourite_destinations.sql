-- Each later trip's destination, beside the commonest one of its user's earlier trips.
-- uses: finished_trips
WITH favourites AS (
    SELECT user_id, dest_place_id AS baseline_place_id
    FROM finished_trips
    WHERE started_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' AND dest_place_id IS NOT NULL
    GROUP BY user_id, dest_place_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, dest_place_id) = 1
)
SELECT trip_id, user_id, dest_place_id AS actual_place_id, baseline_place_id
FROM finished_trips JOIN favourites USING (user_id)
WHERE started_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND dest_place_id IS NOT NULL
