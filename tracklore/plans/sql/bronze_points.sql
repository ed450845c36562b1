-- The archived points with their time and mode.
-- uses: label_asof_match
SELECT p.*, m.recorded_at, m.transport_mode FROM track_points p JOIN label_asof_match m USING (source_file, line_no)
