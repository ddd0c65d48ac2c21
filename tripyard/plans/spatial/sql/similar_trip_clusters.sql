WITH RECURSIVE pairs AS MATERIALIZED ($alike_pairs),
links AS (SELECT id AS a, lower_id AS b FROM pairs UNION ALL SELECT lower_id, id FROM pairs),
reached(id, start) AS (
    SELECT id, id
    FROM ($located_trips) ANTI JOIN pairs USING (id)
    WHERE datetime IS NOT NULL AND km IS NOT NULL
    UNION
    SELECT b, start FROM reached JOIN links ON a = id
)
SELECT id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached
GROUP BY id
