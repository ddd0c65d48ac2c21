SELECT file_id, first_file_id, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM (
    SELECT file_id,
        min(file_id) OVER (PARTITION BY origin_coord, destination_coord, datetime) AS first_file_id
    FROM (SELECT DISTINCT file_id, origin_coord, destination_coord, datetime FROM raw_trips)
)
GROUP BY file_id, first_file_id
