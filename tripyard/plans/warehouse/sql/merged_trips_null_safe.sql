-- New rows get generated ids, left null here.
SELECT id, false AS is_new, * EXCLUDE (id) FROM trips_ldw
UNION ALL
SELECT DISTINCT NULL::BIGINT, true, * EXCLUDE (id)
FROM trips_stg AS staged
ANTI JOIN trips_ldw AS loaded ON loaded.datetime IS NOT DISTINCT FROM staged.datetime
    AND loaded.lat_origin IS NOT DISTINCT FROM staged.lat_origin
    AND loaded.long_origin IS NOT DISTINCT FROM staged.long_origin
    AND loaded.lat_destination IS NOT DISTINCT FROM staged.lat_destination
    AND loaded.long_destination IS NOT DISTINCT FROM staged.long_destination
