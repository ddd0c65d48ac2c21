SELECT 'warehouse' AS layer, id, NULL::BIGINT AS file_id, NULL::BIGINT AS line_no, * EXCLUDE (id)
FROM trips_ldw
UNION ALL
SELECT 'staging', id, NULL, NULL, * EXCLUDE (id)
FROM trips_stg
UNION ALL
SELECT 'delivered', NULL, file_id, line_no, region, trip_time, datasource,
    lat_origin, long_origin, lat_destination, long_destination
FROM ($parsed_raw_trips)
