SELECT * EXCLUDE (in_turn) FROM loaded_costs WHERE NOT in_turn
