-- The warehouse's trips with numeric points, null where unusable, and their length.
SELECT *,
    CASE WHEN origin_lon IS NOT NULL AND destination_lon IS NOT NULL
        THEN 2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(destination_lat - origin_lat) / 2), 2)
            + cos(radians(origin_lat)) * cos(radians(destination_lat))
            * pow(sin(radians(destination_lon - origin_lon) / 2), 2)))) END AS km
FROM (
    SELECT * EXCLUDE (has_origin, has_destination),
        CASE WHEN has_origin THEN try_cast(lat_origin AS DOUBLE) END AS origin_lon,
        CASE WHEN has_origin THEN try_cast(long_origin AS DOUBLE) END AS origin_lat,
        CASE WHEN has_destination THEN try_cast(lat_destination AS DOUBLE) END AS destination_lon,
        CASE WHEN has_destination THEN try_cast(long_destination AS DOUBLE) END AS destination_lat
    FROM (
        SELECT *,
            regexp_full_match(lat_origin, '-?[0-9]+(\.[0-9]+)?')
                AND regexp_full_match(long_origin, '-?[0-9]+(\.[0-9]+)?')
                AND abs(try_cast(lat_origin AS DOUBLE)) <= 180
                AND abs(try_cast(long_origin AS DOUBLE)) <= 90 AS has_origin,
            regexp_full_match(lat_destination, '-?[0-9]+(\.[0-9]+)?')
                AND regexp_full_match(long_destination, '-?[0-9]+(\.[0-9]+)?')
                AND abs(try_cast(lat_destination AS DOUBLE)) <= 180
                AND abs(try_cast(long_destination AS DOUBLE)) <= 90 AS has_destination
        FROM trips_ldw
    )
)
