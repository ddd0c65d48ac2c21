SELECT file_id, chunk_size, count(*) AS records, count(DISTINCT chunk) AS chunks,
    count(DISTINCT (chunk, origin_coord, destination_coord, datetime)) AS kept,
    kept - count(DISTINCT (origin_coord, destination_coord, datetime)) AS leaked
FROM (
    SELECT *, floor((line_no - 1) / chunk_size) AS chunk
    FROM (SELECT *, unnest([10, 10000, 100000]) AS chunk_size FROM raw_trips)
)
GROUP BY file_id, chunk_size
