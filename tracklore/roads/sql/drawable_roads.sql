-- The map's rows with at least two vertices, all of them valid.
SELECT * FROM road_network
WHERE len(geometry) >= 2
  AND len(geometry) = len(list_filter(geometry, lambda vertex: abs(vertex.lat) <= 90 AND abs(vertex.lon) <= 180))
