SELECT grouping(region) = 1 AS all_regions, grouping(datasource) = 1 AS all_sources,
    grouping(month) = 1 AS all_months, region, datasource, month, count(*) AS trips,
    count(DISTINCT (lat_origin, long_origin)) FILTER (lat_origin || long_origin IS NOT NULL)
        AS origins,
    max(datetime) AS latest
FROM (SELECT *, date_trunc('month', datetime)::DATE AS month FROM trips_ldw)
GROUP BY CUBE (region, datasource, month)
HAVING count(*) > 0
