SELECT column_name, spelling, count(*) AS trips,
    first_value(spelling) OVER (PARTITION BY column_name, lower(trim(spelling, ' '))
        ORDER BY count(*) DESC, spelling) AS canonical
FROM trips_ldw UNPIVOT (spelling FOR column_name IN (region, datasource))
GROUP BY column_name, spelling
QUALIFY spelling <> canonical
