SELECT region, count(region) AS qty,
    row_number() OVER (ORDER BY count(region) DESC, region) AS position
FROM trips_ldw
GROUP BY region
