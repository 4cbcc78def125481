"""Column expressions: each builds a `Column` and starts no job."""
