SELECT *,
    CASE
        WHEN region IS NULL THEN 'missing'
        WHEN lower(trim(region, ' ')) = lower(trim(suggested_region, ' ')) THEN 'spelling'
        ELSE 'elsewhere'
    END AS problem
FROM (
    SELECT id, trips.region, min(area_id) AS area_id,
        arg_min(box.region, area_id) AS suggested_region
    FROM ($located_trips) AS trips
    JOIN area_boxes AS box
        ON origin_lon BETWEEN min_lon AND max_lon AND origin_lat BETWEEN min_lat AND max_lat
    WHERE kind = 'city' AND box.region IS NOT NULL
    GROUP BY id, trips.region
    HAVING count(*) FILTER (box.region = trips.region) = 0
)
