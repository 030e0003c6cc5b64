"""Column expressions: keys, times, text formats, column types and chart filters."""
