-- Without the generated ids.
WITH kept AS (
    SELECT *, floor((line_no - 1) / 10000)::BIGINT AS chunk_no
    FROM ($parsed_raw_trips) SEMI JOIN drop_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY file_id, chunk_no, origin_coord, destination_coord, datetime
        ORDER BY line_no) = 1
), sound AS (
    SELECT * FROM kept WHERE file_id NOT IN (SELECT file_id FROM kept WHERE is_bad)
)
SELECT 'trips' AS target, region, trip_time AS datetime, datasource, lat_origin, long_origin,
    lat_destination, long_destination, NULL::INTEGER AS weekofyear, NULL::BIGINT AS count
FROM sound
UNION ALL
SELECT 'trips_by_area', region, NULL, NULL, NULL, NULL, NULL, NULL, week(trip_time)::INTEGER, count(*)
FROM sound
WHERE region IS NOT NULL AND trip_time IS NOT NULL
GROUP BY file_id, chunk_no, region, week(trip_time)
