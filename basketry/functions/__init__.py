"""Column expressions for derived columns."""
