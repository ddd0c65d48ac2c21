SELECT *, trips / weeks AS avg_per_week, trips / active_weeks AS avg_per_active_week
FROM (
    SELECT region, count(*) AS trips, ($weeks_covered) AS weeks,
        count(DISTINCT date_trunc('week', datetime)) AS active_weeks
    FROM trips_ldw
    WHERE region IS NOT NULL AND datetime IS NOT NULL
    GROUP BY region
)
