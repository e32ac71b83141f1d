"""Column expressions for values, timestamps, error metrics and wire formats."""
