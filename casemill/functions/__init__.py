"""Column expressions and schema helpers; nothing here triggers a Spark job."""
