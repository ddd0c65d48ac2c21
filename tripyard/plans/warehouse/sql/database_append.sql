SELECT * FROM trips_stg
