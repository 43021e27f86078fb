"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that write tables also accept a `target` output directory, which defaults to scratch space.
Each module has a companion `_sql` module with independent DuckDB SQL reference queries for the tests.
"""
