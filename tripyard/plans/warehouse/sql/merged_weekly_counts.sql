-- New rows get generated ids, left null here.
SELECT id, false AS is_new, region, weekofyear, count::BIGINT AS count FROM trips_by_area_ldw
UNION ALL
SELECT DISTINCT NULL::BIGINT, true, region, weekofyear, count
FROM trips_by_area_stg ANTI JOIN trips_by_area_ldw USING (region, weekofyear, count)
