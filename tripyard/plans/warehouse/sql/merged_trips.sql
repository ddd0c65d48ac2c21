-- New rows get generated ids, left null here.
SELECT id, false AS is_new, * EXCLUDE (id) FROM trips_ldw
UNION ALL
SELECT NULL, true, * FROM ($unseen_staged_trips)
