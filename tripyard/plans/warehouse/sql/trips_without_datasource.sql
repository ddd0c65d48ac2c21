-- New rows get generated ids, left null here.
WITH remaining AS (
    SELECT * FROM trips_ldw WHERE datasource IS DISTINCT FROM 'cheap_mobile'
), offers AS (
    SELECT file_id, line_no, region, trip_time AS datetime, datasource,
        lat_origin, long_origin, lat_destination, long_destination
    FROM ($parsed_raw_trips)
    WHERE datasource != 'cheap_mobile' AND NOT is_bad
)
SELECT id, id AS old_id, * EXCLUDE (id) FROM remaining
UNION ALL
SELECT NULL, NULL, * EXCLUDE (file_id, line_no)
FROM offers
SEMI JOIN trips_ldw USING (datetime, lat_origin, long_origin, lat_destination, long_destination)
ANTI JOIN remaining USING (datetime, lat_origin, long_origin, lat_destination, long_destination)
QUALIFY row_number() OVER (
    PARTITION BY datetime, lat_origin, long_origin, lat_destination, long_destination
    ORDER BY file_id, line_no) = 1
