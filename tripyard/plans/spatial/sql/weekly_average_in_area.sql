-- For the default area, the whole globe.
SELECT *, if(trips = 0, 0, trips / weeks) AS avg_per_week
FROM (
    SELECT count(datetime) AS trips, ($weeks_covered) AS weeks,
        count(DISTINCT date_trunc('week', datetime)) AS active_weeks
    FROM ($located_trips)
    WHERE origin_lon IS NOT NULL
)
