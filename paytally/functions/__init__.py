"""Column expressions and window arithmetic shared by the jobs."""
