SELECT id, min(lower_id) AS match_id, count(*) AS matches FROM ($alike_pairs) GROUP BY id
