WITH unfinished AS (
    SELECT file_id FROM drop_files
    EXCEPT
    SELECT file_id FROM ingest_attempts WHERE task_name = 'load_trips' AND outcome = 'success'
), pending AS (
    SELECT * FROM ($parsed_raw_trips) SEMI JOIN unfinished USING (file_id)
), inserted AS (
    SELECT file_id
    FROM pending
    ANTI JOIN trips_ldw AS loaded ON loaded.datetime IS NOT DISTINCT FROM pending.trip_time
        AND loaded.lat_origin IS NOT DISTINCT FROM pending.lat_origin
        AND loaded.long_origin IS NOT DISTINCT FROM pending.long_origin
        AND loaded.lat_destination IS NOT DISTINCT FROM pending.lat_destination
        AND loaded.long_destination IS NOT DISTINCT FROM pending.long_destination
    WHERE NOT is_bad
    QUALIFY row_number() OVER (
        PARTITION BY trip_time, lat_origin, long_origin, lat_destination, long_destination
        ORDER BY file_id, line_no) = 1
)
SELECT file_id, count(line_no) AS records, count(*) FILTER (is_bad) AS rejected,
    (SELECT count(*) FROM inserted WHERE inserted.file_id = unfinished.file_id) AS inserted
FROM unfinished LEFT JOIN pending USING (file_id)
GROUP BY file_id
