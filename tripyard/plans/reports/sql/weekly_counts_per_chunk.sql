WITH kept AS (
    SELECT *, floor((line_no - 1) / 10000)::BIGINT AS chunk_no
    FROM ($parsed_raw_trips)
    QUALIFY row_number() OVER (
        PARTITION BY file_id, chunk_no, origin_coord, destination_coord, datetime
        ORDER BY line_no) = 1
)
SELECT file_id, chunk_no, region, week(trip_time)::INTEGER AS weekofyear, count(*) AS count
FROM kept
WHERE region IS NOT NULL AND trip_time IS NOT NULL
GROUP BY ALL
