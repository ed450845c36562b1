-- The shares of road types and turns of each user with at least 20 driven steps.
-- uses: driven_steps
SELECT user_id, count(*) FILTER (road_type = 'highway') / count(*) AS highway_share,
       count(*) FILTER (road_type = 'primary') / count(*) AS primary_share,
       count(*) FILTER (road_type = 'residential') / count(*) AS residential_share,
       count(*) FILTER (turn = 'left') / count(*) AS left_share,
       count(*) FILTER (turn = 'u_turn') / count(*) AS u_turn_share
FROM driven_steps
GROUP BY user_id
HAVING count(*) >= 20
