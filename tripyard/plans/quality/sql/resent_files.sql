SELECT file_id, min(file_id) OVER (PARTITION BY content) AS first_file_id, records
FROM (
    SELECT file_id, count(*) AS records,
        list([region, origin_coord, destination_coord, datetime, datasource] ORDER BY line_no)
            AS content
    FROM raw_trips
    GROUP BY file_id
)
QUALIFY first_file_id < file_id
