-- uses: point_cells, track_overlaps
WITH sizeable AS (
    SELECT source_file FROM point_cells GROUP BY source_file HAVING count(DISTINCT (cell_y, cell_x)) >= 5
)
SELECT file_a, file_b, overlap
FROM track_overlaps
WHERE file_a < file_b AND user_a != user_b AND overlap >= 0.7
  AND file_a IN (SELECT * FROM sizeable) AND file_b IN (SELECT * FROM sizeable)
