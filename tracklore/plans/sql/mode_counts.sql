-- uses: silver_trips
SELECT transport_mode, count(*) AS trip_count, (rank() OVER (ORDER BY count(*) DESC))::INT AS frequency_rank
FROM silver_trips
GROUP BY transport_mode
