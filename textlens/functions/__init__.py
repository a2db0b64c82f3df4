"""Column expressions and the small per-word helpers used inside pandas UDFs."""
