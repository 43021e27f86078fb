"""Batch jobs that maintain stored tables and are safe to rerun after a failure."""
