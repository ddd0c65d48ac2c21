WITH kept AS (
    SELECT *, floor((line_no - 1) / 10)::BIGINT AS chunk_no
    FROM ($parsed_raw_trips)
    QUALIFY row_number() OVER (
        PARTITION BY file_id, chunk_no, origin_coord, destination_coord, datetime
        ORDER BY line_no) = 1
)
SELECT file_id, chunk_no, nullif(region, '') AS region, trip_time AS datetime,
    nullif(datasource, '') AS datasource,
    nullif(lat_origin, '') AS lat_origin, nullif(long_origin, '') AS long_origin,
    nullif(lat_destination, '') AS lat_destination, nullif(long_destination, '') AS long_destination
FROM kept
WHERE file_id NOT IN (SELECT file_id FROM kept WHERE bad_time)
