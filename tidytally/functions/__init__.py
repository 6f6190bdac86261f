"""Column expressions: parsing, rounding, formatting and calendar arithmetic."""
