SELECT * FROM loaded_readmission_mart WHERE (SELECT bool_and(passed) FROM refresh_preconditions)
