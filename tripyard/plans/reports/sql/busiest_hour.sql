WITH spans AS (
    SELECT region, datetime AS span_start, count(*) OVER span AS trips,
        count(DISTINCT datasource) OVER span AS datasources
    FROM trips_ldw
    WHERE region IS NOT NULL AND datetime IS NOT NULL
    WINDOW span AS (PARTITION BY region ORDER BY epoch_us(datetime)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY region ORDER BY trips DESC, span_start) = 1
