-- Without the generated id.
SELECT region, origin_coord, destination_coord, trip_time AS datetime, datasource
FROM ($parsed_raw_trips)
WHERE NOT (bad_time OR long_region OR long_datasource)
    AND coalesce(greatest(length(origin_coord), length(destination_coord)), 0) <= 100
