SELECT * EXCLUDE (in_turn) FROM loaded_hospitals WHERE NOT in_turn
