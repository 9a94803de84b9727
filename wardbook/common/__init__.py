"""Domain-independent Spark utilities: scratch storage, skew handling, ranking and graphs."""
