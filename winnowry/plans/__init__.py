"""Batch jobs over the shop's tables.

Every job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
tables also take ``output_dir``, which defaults to the application's scratch directory.
"""
