WITH districts AS (SELECT * FROM area_boxes WHERE kind = 'district'),
flows AS (
    SELECT a.area_id AS from_area_id, b.area_id AS to_area_id, count(*) AS trips
    FROM ($located_trips)
    JOIN districts AS a ON origin_lon BETWEEN a.min_lon AND a.max_lon
        AND origin_lat BETWEEN a.min_lat AND a.max_lat
    JOIN districts AS b ON destination_lon BETWEEN b.min_lon AND b.max_lon
        AND destination_lat BETWEEN b.min_lat AND b.max_lat
    GROUP BY ALL
)
SELECT flows.*, coalesce(back.trips, 0) AS return_trips,
    flows.trips / sum(flows.trips) OVER (PARTITION BY flows.from_area_id) AS share
FROM flows
LEFT JOIN flows AS back
    ON back.from_area_id = flows.to_area_id AND back.to_area_id = flows.from_area_id
