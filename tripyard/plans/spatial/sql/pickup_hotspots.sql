WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cell_x, cell_y) AS cell
    FROM (
        SELECT floor(200 * origin_lon)::INTEGER AS cell_x,
            floor(200 * origin_lat)::INTEGER AS cell_y, count(*) AS trips
        FROM ($located_trips)
        WHERE origin_lon IS NOT NULL
        GROUP BY cell_x, cell_y
        QUALIFY count(*) >= 2 AND count(*) * 20000 >= sum(count(*)) OVER ()
    )
), links AS MATERIALIZED (
    SELECT a.cell AS a, b.cell AS b
    FROM dense AS a
    JOIN dense AS b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
        AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
), reached(cell, start) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, start FROM reached JOIN links ON a = cell
)
SELECT own.cell_x, own.cell_y, own.trips, head.cell_x AS hotspot_x, head.cell_y AS hotspot_y,
    count(*) OVER hotspot AS hotspot_cells, (sum(own.trips) OVER hotspot)::BIGINT AS hotspot_trips
FROM (SELECT cell, min(start) AS start FROM reached GROUP BY cell) AS labels
JOIN dense AS own USING (cell)
JOIN dense AS head ON head.cell = labels.start
WINDOW hotspot AS (PARTITION BY labels.start)
