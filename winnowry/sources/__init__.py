"""Data sources and sinks: Parquet inputs, CSV files and the output store."""
