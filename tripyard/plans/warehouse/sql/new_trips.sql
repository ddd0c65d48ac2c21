SELECT * FROM ($unseen_staged_trips)
