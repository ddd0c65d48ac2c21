SELECT region, datasource, count(*) AS trips, avg(km) AS mean_km,
    list(km ORDER BY km)[(count(*) + 1) // 2] AS median_km,
    list(km ORDER BY km)[(95 * count(*) + 99) // 100] AS p95_km,
    max(km) AS max_km
FROM ($located_trips)
WHERE km IS NOT NULL
GROUP BY region, datasource
