"""Data-quality jobs on Spark: load, profile, repair, audit and publish dirty tables."""

__version__ = "0.1.0"
