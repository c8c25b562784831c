"""Column expressions: array aggregates, JSON parsing and the record text forms."""
