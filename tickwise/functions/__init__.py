"""Column expressions and small helpers used inside Spark jobs."""
