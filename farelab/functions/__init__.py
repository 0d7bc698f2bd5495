"""Column expressions: distance, local time, hashing, number parsing and formatting."""
