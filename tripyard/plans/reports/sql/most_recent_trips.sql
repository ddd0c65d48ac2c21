SELECT id, (row_number() OVER newest_first)::INTEGER AS position, * EXCLUDE (id)
FROM trips_ldw
WHERE datetime IS NOT NULL
WINDOW newest_first AS (PARTITION BY region ORDER BY datetime DESC, id)
QUALIFY row_number() OVER newest_first <= 10
