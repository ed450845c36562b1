-- The overlap of every two tracks that share a cell, and of each track with itself, by brute force.
-- uses: point_cells
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS size
    FROM (SELECT DISTINCT source_file, user_id, cell_y, cell_x FROM point_cells)
)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.user_id AS user_a, b.user_id AS user_b,
       count(*) / (min(a.size + b.size) - count(*)) AS overlap
FROM cells a JOIN cells b USING (cell_y, cell_x)
GROUP BY ALL
