-- uses: silver_traces
SELECT source_file, count(*) AS point_count, min(longitude) AS min_lon, min(latitude) AS min_lat,
       max(longitude) AS max_lon, max(latitude) AS max_lat
FROM silver_traces
GROUP BY source_file
