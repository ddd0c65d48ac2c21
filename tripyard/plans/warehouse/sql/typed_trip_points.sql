SELECT id, region, datetime, datasource,
    origin_lon, origin_lat, destination_lon, destination_lat, km AS distance_km
FROM ($located_trips)
