-- The points of the raw files with their time and mode.
-- uses: bronze_ingest
SELECT *, try_cast(date_str || ' ' || time_str AS TIMESTAMP) AS recorded_at FROM bronze_ingest
