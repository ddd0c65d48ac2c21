SELECT file_id, line_no, position, position // 10000 AS chunk_no
FROM (SELECT *, row_number() OVER (ORDER BY file_id, line_no) - 1 AS position FROM raw_trips)
