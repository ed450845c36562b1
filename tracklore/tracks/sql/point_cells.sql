-- The silver points with their map cell.
-- uses: silver_traces
SELECT *, floor(latitude * 1000 + 0.5)::BIGINT AS cell_y, floor(longitude * 1000 + 0.5)::BIGINT AS cell_x
FROM silver_traces
