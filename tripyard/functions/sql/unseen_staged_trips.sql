-- The distinct staged trips whose key no warehouse row has; a null matches nothing.
SELECT DISTINCT * EXCLUDE (id)
FROM trips_stg
ANTI JOIN trips_ldw USING (datetime, lat_origin, long_origin, lat_destination, long_destination)
