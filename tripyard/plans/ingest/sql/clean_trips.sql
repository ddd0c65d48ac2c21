SELECT file_id, line_no, region, trip_time AS datetime, datasource,
    lat_origin, long_origin, lat_destination, long_destination
FROM ($parsed_raw_trips) AS parsed
WHERE NOT bad_time
QUALIFY row_number() OVER (
    PARTITION BY origin_coord, destination_coord, parsed.datetime ORDER BY file_id, line_no) = 1
