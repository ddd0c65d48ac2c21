-- Each trip with every trip of lower id within 60 seconds and 0.1 km at both ends.
WITH placed AS (SELECT * FROM ($located_trips) WHERE km IS NOT NULL)
SELECT a.id, b.id AS lower_id
FROM placed AS a
JOIN placed AS b ON b.datetime >= a.datetime - INTERVAL 60 SECONDS
    AND b.datetime <= a.datetime + INTERVAL 60 SECONDS
WHERE sign(a.id - b.id) = 1
    AND 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.origin_lat - a.origin_lat) / 2), 2)
        + cos(radians(a.origin_lat)) * cos(radians(b.origin_lat))
        * pow(sin(radians(b.origin_lon - a.origin_lon) / 2), 2)))) <= 0.1
    AND 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.destination_lat - a.destination_lat) / 2), 2)
        + cos(radians(a.destination_lat)) * cos(radians(b.destination_lat))
        * pow(sin(radians(b.destination_lon - a.destination_lon) / 2), 2)))) <= 0.1
