"""Column expressions: parsing flight text, rounding and rendering values."""
