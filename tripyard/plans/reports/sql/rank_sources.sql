SELECT region, datasource, count(*) AS trips, max(datetime) AS latest,
    (row_number() OVER (PARTITION BY region
        ORDER BY max(datetime) DESC NULLS FIRST, datasource NULLS LAST))::INTEGER AS rnk
FROM trips_ldw
GROUP BY region, datasource
