"""Column expressions for missing values, dates and strings."""
