"""Feature engineering, models and evaluation, built on Spark ML."""
