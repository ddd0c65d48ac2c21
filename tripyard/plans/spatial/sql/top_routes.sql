WITH hours AS (
    SELECT region,
        floor(100 * origin_lon)::INTEGER AS origin_x,
        floor(100 * origin_lat)::INTEGER AS origin_y,
        floor(100 * destination_lon)::INTEGER AS destination_x,
        floor(100 * destination_lat)::INTEGER AS destination_y,
        hour(datetime)::INTEGER AS hour, count(*) AS hour_trips
    FROM ($located_trips)
    WHERE region IS NOT NULL AND km IS NOT NULL
    GROUP BY ALL
)
SELECT region, (row_number() OVER busiest_first)::INTEGER AS position,
    origin_x, origin_y, destination_x, destination_y, sum(hour_trips)::BIGINT AS trips,
    first(hour ORDER BY hour_trips DESC, hour) FILTER (hour IS NOT NULL) AS peak_hour
FROM hours
WHERE origin_x <> destination_x OR origin_y <> destination_y
GROUP BY region, origin_x, origin_y, destination_x, destination_y
WINDOW busiest_first AS (PARTITION BY region
    ORDER BY sum(hour_trips) DESC, origin_x, origin_y, destination_x, destination_y)
QUALIFY row_number() OVER busiest_first <= 5
