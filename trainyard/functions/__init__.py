"""Column expressions and join helpers shared by all jobs."""
