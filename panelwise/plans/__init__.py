"""End-to-end batch jobs that read input tables and write results."""
