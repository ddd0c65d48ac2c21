SELECT DISTINCT region, weekofyear, count::BIGINT AS count
FROM trips_by_area_stg ANTI JOIN trips_by_area_ldw USING (region, weekofyear, count)
