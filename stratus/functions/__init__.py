"""Column expressions: strict JSON, time handling, exact means and category labels."""
