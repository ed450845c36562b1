-- uses: track_endpoints
SELECT user_id, cell_y, cell_x, count(*) AS visit_count, avg(latitude) AS latitude, avg(longitude) AS longitude,
       max(recorded_at) AS last_visited
FROM track_endpoints
GROUP BY user_id, cell_y, cell_x
HAVING count(*) >= 3
