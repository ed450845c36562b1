-- uses: warehouse_trip_load
SELECT source_file, user_id, id AS trip_id, point_count < 10 OR overflow AS deleted,
       if(deleted, 0, 1)::BIGINT AS trip_rows, if(deleted, 0, point_count)::BIGINT AS point_rows,
       point_rows AS training_rows, if(deleted, 1 + 2 * point_count, 0)::BIGINT AS removed_rows
FROM warehouse_trip_load
