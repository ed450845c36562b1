-- The steps after they were completed, with the road's name in place of an instruction that was filled in.
SELECT id, trip_id, coalesce(instruction, name, '') AS instruction_part,
       coalesce(duration_seconds, CASE WHEN distance_meters >= 0 THEN
           round((distance_meters * 3600)::DOUBLE / (1000.0 * if(speed_limit_kph > 0, speed_limit_kph, 50)))
       END::INT) AS seconds,
       if(attributes = '{}',
          json_merge_patch('{}', json_object('road_type', road_type, 'speed_limit_kph', speed_limit_kph))::VARCHAR,
          attributes) AS described,
       instruction IS NULL AS instruction_filled, seconds IS DISTINCT FROM duration_seconds AS duration_filled,
       described != attributes AS attributes_filled
FROM route_steps LEFT JOIN road_network USING (segment_id)
