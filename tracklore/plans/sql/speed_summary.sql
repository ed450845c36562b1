-- uses: silver_traces
SELECT layer, count(speed_mps) AS speed_count, avg(speed_mps) AS mean_mps, stddev_samp(speed_mps) AS std_mps,
       min(speed_mps) AS min_mps, quantile_cont(speed_mps, 0.25) AS p25_mps,
       quantile_cont(speed_mps, 0.5) AS p50_mps, quantile_cont(speed_mps, 0.75) AS p75_mps,
       max(speed_mps) AS max_mps
FROM (VALUES ('silver'), ('gold')) layers (layer)
LEFT JOIN silver_traces ON layer = 'silver' OR speed_mps <= 150
GROUP BY layer
