SELECT coalesce(strftime(datetime, '%Y-%m'), 'unknown') AS month,
    nullif(region, '') AS region,
    'POINT (' || lat_origin || ' ' || long_origin || ')' AS origin_coord,
    'POINT (' || lat_destination || ' ' || long_destination || ')' AS destination_coord,
    strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime,
    nullif(datasource, '') AS datasource
FROM trips_ldw
