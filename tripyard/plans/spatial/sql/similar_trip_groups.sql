SELECT floor(100 * origin_lon)::INTEGER AS origin_x,
    floor(100 * origin_lat)::INTEGER AS origin_y,
    floor(100 * destination_lon)::INTEGER AS destination_x,
    floor(100 * destination_lat)::INTEGER AS destination_y,
    hour(datetime)::INTEGER AS hour,
    count(*) AS trips, count(DISTINCT datetime::DATE) AS days, min(id) AS first_id
FROM ($located_trips)
WHERE datetime IS NOT NULL AND km IS NOT NULL
GROUP BY ALL
