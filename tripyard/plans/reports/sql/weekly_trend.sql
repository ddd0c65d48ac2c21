WITH counted AS (
    SELECT region, date_trunc('week', datetime)::DATE AS week_start, count(*) AS trips
    FROM trips_ldw
    WHERE region IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT region, week_start, coalesce(trips, 0) AS trips
    FROM (
        SELECT region,
            unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
                AS week_start
        FROM counted
        GROUP BY region
    ) LEFT JOIN counted USING (region, week_start)
)
SELECT region, week_start, isoyear(week_start)::INTEGER AS iso_year,
    week(week_start)::INTEGER AS weekofyear, trips,
    trips - lag(trips) OVER (PARTITION BY region ORDER BY week_start) AS change,
    avg(trips) OVER (PARTITION BY region ORDER BY week_start ROWS 3 PRECEDING) AS avg_4_weeks
FROM series
