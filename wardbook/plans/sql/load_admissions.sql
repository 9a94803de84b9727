SELECT * EXCLUDE (in_turn) FROM loaded_admissions WHERE NOT in_turn
