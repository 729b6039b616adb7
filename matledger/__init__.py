"""Load, validate and analyse athletes' training logs with Apache Spark."""

__version__ = "0.1.0"
