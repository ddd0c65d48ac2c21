-- The vectors from which patterns are learned.
SELECT area_id, id, origin_lon, origin_lat, destination_lon, destination_lat,
    0.05 * cos(2 * pi() * epoch(datetime::TIME) / 86400) AS clock_x,
    0.05 * sin(2 * pi() * epoch(datetime::TIME) / 86400) AS clock_y
FROM ($located_trips)
JOIN area_boxes
    ON origin_lon BETWEEN min_lon AND max_lon AND origin_lat BETWEEN min_lat AND max_lat
    AND destination_lon BETWEEN min_lon AND max_lon AND destination_lat BETWEEN min_lat AND max_lat
WHERE kind = 'city' AND datetime IS NOT NULL
