WITH ends AS (
    SELECT id, side, region, datasource, try_cast(y AS DOUBLE) AS lon, try_cast(x AS DOUBLE) AS lat
    FROM (
        SELECT *, unnest(['origin', 'destination']) AS side,
            unnest([lat_origin, lat_destination]) AS x, unnest([long_origin, long_destination]) AS y
        FROM trips_ldw
    )
    WHERE regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(y, '-?[0-9]+(\.[0-9]+)?')
)
SELECT ends.*
FROM ends JOIN area_boxes USING (region)
WHERE kind = 'city' AND abs(lon) <= 180 AND abs(lat) <= 90
GROUP BY ALL
HAVING count(*) FILTER (lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat) > 0
    AND count(*) FILTER (lat BETWEEN min_lon AND max_lon AND lon BETWEEN min_lat AND max_lat) = 0
