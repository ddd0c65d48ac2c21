SELECT *, if(trips = 0, 0, trips / weeks) AS avg_per_week
FROM (
    SELECT area_id, count(datetime) AS trips, ($weeks_covered) AS weeks,
        count(DISTINCT date_trunc('week', datetime)) AS active_weeks
    FROM area_boxes
    LEFT JOIN ($located_trips)
        ON origin_lon BETWEEN min_lon AND max_lon AND origin_lat BETWEEN min_lat AND max_lat
    GROUP BY area_id
)
