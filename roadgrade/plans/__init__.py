"""Batch jobs on the accident tables. Each takes a SparkSession and the directory containing its input tables."""
