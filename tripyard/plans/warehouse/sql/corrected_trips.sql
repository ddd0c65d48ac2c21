-- Inserted rows get generated ids, left null here.
WITH corrections AS (
    SELECT * FROM trips_stg
    WHERE datetime::VARCHAR || lat_origin || long_origin || lat_destination || long_destination
        IS NOT NULL
    QUALIFY id = max(id) OVER (
        PARTITION BY datetime, lat_origin, long_origin, lat_destination, long_destination)
)
SELECT loaded.id, loaded.id AS old_id,
    CASE
        WHEN loaded.id IS NULL THEN 'inserted'
        WHEN coalesce(fix.region, loaded.region) IS DISTINCT FROM loaded.region
            OR coalesce(fix.datasource, loaded.datasource) IS DISTINCT FROM loaded.datasource
            THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    coalesce(fix.region, loaded.region) AS region, datetime,
    coalesce(fix.datasource, loaded.datasource) AS datasource,
    lat_origin, long_origin, lat_destination, long_destination
FROM trips_ldw AS loaded
FULL JOIN corrections AS fix
    USING (datetime, lat_origin, long_origin, lat_destination, long_destination)
