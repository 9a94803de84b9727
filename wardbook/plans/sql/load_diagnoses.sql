SELECT * EXCLUDE (in_turn) FROM loaded_diagnoses WHERE NOT in_turn
