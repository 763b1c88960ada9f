"""Column expressions for calendar arithmetic, bucketing, parsing and missing-value handling."""
