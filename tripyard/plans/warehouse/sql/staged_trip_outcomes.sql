WITH staged AS (
    SELECT *, min(id) OVER (PARTITION BY region, datetime, datasource,
        lat_origin, long_origin, lat_destination, long_destination) < id AS is_repeat,
        datetime::VARCHAR || lat_origin || long_origin || lat_destination || long_destination
            IS NULL AS has_null_key
    FROM trips_stg
)
SELECT staged.id,
    CASE
        WHEN count(loaded.id) FILTER (loaded.region IS NOT DISTINCT FROM staged.region
            AND loaded.datasource IS NOT DISTINCT FROM staged.datasource) > 0 THEN 'known'
        WHEN count(loaded.id) > 0 THEN 'conflict'
        WHEN is_repeat THEN 'repeat'
        WHEN has_null_key THEN 'new_null_key'
        ELSE 'new'
    END AS outcome,
    min(loaded.id) AS warehouse_id
FROM staged
LEFT JOIN trips_ldw AS loaded
    USING (datetime, lat_origin, long_origin, lat_destination, long_destination)
GROUP BY staged.id, is_repeat, has_null_key
