WITH counted AS (
    SELECT region, isodow(datetime) AS weekday, hour(datetime) AS hour, count(*) AS trips
    FROM trips_ldw
    WHERE region IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT *, unnest(range(24)) AS hour
    FROM (
        SELECT region, sum(trips) AS total, unnest(range(1, 8)) AS weekday
        FROM counted
        GROUP BY region
    )
)
SELECT region, weekday::INTEGER AS weekday, hour::INTEGER AS hour,
    coalesce(counted.trips, 0) AS trips, coalesce(counted.trips, 0) / total AS share
FROM slots LEFT JOIN counted USING (region, weekday, hour)
