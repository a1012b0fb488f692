"""Column expressions: dates, text and geometry, built from Spark's own functions."""
