WITH leaders AS (
    SELECT region, datasource, max(datetime) AS latest,
        (sum(count(*)) OVER (PARTITION BY region))::BIGINT AS qty
    FROM trips_ldw
    WHERE region IS NOT NULL
    GROUP BY region, datasource
    QUALIFY row_number() OVER (
        PARTITION BY region ORDER BY max(datetime) DESC NULLS FIRST, datasource NULLS LAST) = 1
    ORDER BY qty DESC, region
    LIMIT 2
)
SELECT *, (row_number() OVER (ORDER BY latest DESC NULLS FIRST, region))::INTEGER AS position
FROM leaders
