SELECT origin_coord, destination_coord, datetime,
    count(*) AS copies,
    count(DISTINCT file_id) AS files,
    count(DISTINCT region) AS regions,
    count(DISTINCT datasource) AS datasources,
    min(file_id) AS first_file_id,
    first(line_no ORDER BY file_id, line_no) AS first_line_no,
    first(datasource ORDER BY file_id, line_no) AS first_datasource,
    max(file_id) AS last_file_id
FROM raw_trips
GROUP BY ALL
HAVING count(*) > 1
