"""Load, validate, explore and model drug safety case reports on Apache Spark."""

__version__ = "0.1.0"
