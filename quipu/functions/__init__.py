"""Column expressions used across the jobs.  All are native Spark
expressions, so they stay inside whole-stage code generation."""
