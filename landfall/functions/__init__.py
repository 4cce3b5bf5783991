"""Column expressions for dirty text, numbers and dates. All are native Spark and none fails on bad input."""
