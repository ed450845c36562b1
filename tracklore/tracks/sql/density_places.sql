-- uses: track_endpoints
WITH RECURSIVE ends AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY source_file, point_index) AS id, source_file, point_index, user_id,
           radians(latitude) AS lat, radians(longitude) AS lon
    FROM track_endpoints
), near AS MATERIALIZED (
    SELECT a.id, b.id AS other,
           12742000 * asin(sqrt(sin((b.lat - a.lat) / 2) ^ 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2)) AS distance
    FROM ends a JOIN ends b USING (user_id)
    WHERE distance <= 50
), cores AS MATERIALIZED (
    SELECT id FROM near GROUP BY id HAVING count(*) >= 3
), reach (id, place) AS (
    SELECT id, id FROM cores
    UNION
    SELECT near.other, place FROM reach JOIN near USING (id) JOIN cores ON cores.id = near.other
), placed AS (
    SELECT near.id, first(place ORDER BY distance, other, place) AS place
    FROM near JOIN reach ON reach.id = near.other
    GROUP BY near.id
)
SELECT e.source_file, e.point_index, e.user_id,
       CASE WHEN e.id IN (SELECT id FROM cores) THEN 'core' WHEN place IS NULL THEN 'noise' ELSE 'border' END AS role,
       p.source_file AS place_file, p.point_index AS place_point_index
FROM ends e LEFT JOIN placed USING (id) LEFT JOIN ends p ON p.id = placed.place
