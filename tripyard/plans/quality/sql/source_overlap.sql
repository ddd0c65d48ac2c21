WITH reported AS (
    SELECT *, count(*) OVER (PARTITION BY datasource) AS trips
    FROM (SELECT DISTINCT origin_coord, destination_coord, datetime, datasource FROM raw_trips)
    WHERE origin_coord || destination_coord || datetime || datasource IS NOT NULL
)
SELECT a.datasource AS source_a, b.datasource AS source_b, a.trips AS trips_a, b.trips AS trips_b,
    count(*) AS shared, count(*) / (a.trips + b.trips - count(*)) AS jaccard
FROM reported AS a JOIN reported AS b USING (origin_coord, destination_coord, datetime)
WHERE a.datasource < b.datasource
GROUP BY a.datasource, b.datasource, a.trips, b.trips
