WITH tallies AS (
    SELECT column_name, text, count(*) AS copies
    FROM raw_trips UNPIVOT (
        text FOR column_name IN (region, origin_coord, destination_coord, datetime, datasource))
    GROUP BY ALL
)
SELECT column_name,
    (SELECT count(*) FROM raw_trips) AS records,
    ((SELECT count(*) FROM raw_trips) - coalesce(sum(copies), 0))::BIGINT AS nulls,
    count(text) AS distinct_values,
    min(length(text))::INTEGER AS min_length,
    max(length(text))::INTEGER AS max_length,
    first(text ORDER BY copies DESC, text) AS top_value,
    max(copies) AS top_count
FROM unnest(['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource'])
    AS fields(column_name)
LEFT JOIN tallies USING (column_name)
GROUP BY column_name
