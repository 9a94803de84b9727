SELECT * EXCLUDE (in_turn) FROM loaded_patients WHERE NOT in_turn
