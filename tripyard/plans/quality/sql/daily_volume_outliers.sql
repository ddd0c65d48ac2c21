WITH counted AS (
    SELECT region, datetime::DATE AS day, count(*) AS trips
    FROM trips_ldw
    WHERE region IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT region, min(day) AS first_day,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM counted
    GROUP BY region
), judged AS (
    SELECT region, day, first_day, coalesce(trips, 0) AS trips,
        median(coalesce(trips, 0)::DOUBLE) OVER (PARTITION BY region, isodow(day) ORDER BY day
            ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN counted USING (region, day)
)
SELECT region, day, trips, baseline, if(trips > baseline, 'high', 'low') AS direction
FROM judged
WHERE day - first_day >= 56 AND abs(trips - baseline) >= 3 AND abs(trips - baseline) > baseline / 2
