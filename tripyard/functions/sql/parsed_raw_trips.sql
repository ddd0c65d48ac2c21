-- All delivered records, parsed.
WITH records AS (SELECT * FROM raw_trips)
$parsed_records
