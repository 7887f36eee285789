"""Column expressions using Spark built-in functions, for both batch and streaming queries."""
