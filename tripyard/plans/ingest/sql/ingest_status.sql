WITH kept AS (
    SELECT *, floor((line_no - 1) / 100000)::BIGINT AS chunk_no
    FROM ($parsed_raw_trips)
    QUALIFY row_number() OVER (
        PARTITION BY file_id, chunk_no, origin_coord, destination_coord, datetime
        ORDER BY line_no) = 1
)
SELECT file_id, file_name,
    CASE WHEN bool_or(is_bad) THEN 'failed' ELSE 'success' END AS status,
    (SELECT count(*) FROM raw_trips WHERE raw_trips.file_id = drop_files.file_id) AS records,
    count(DISTINCT chunk_no) AS chunks,
    count(line_no) AS kept,
    count(*) FILTER (is_bad) AS bad_records,
    min(line_no) FILTER (is_bad) AS first_bad_line,
    arg_min(CASE
        WHEN bad_time THEN 'bad_time'
        WHEN long_region THEN 'long_region'
        WHEN long_datasource THEN 'long_datasource'
        ELSE 'long_point'
    END || ' at line ' || line_no, line_no) FILTER (is_bad) AS error
FROM drop_files LEFT JOIN kept USING (file_id)
GROUP BY file_id, file_name
