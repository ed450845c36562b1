-- The first and the last point of each track.
-- uses: point_cells
SELECT * FROM point_cells QUALIFY point_index IN (0, max(point_index) OVER (PARTITION BY source_file))
