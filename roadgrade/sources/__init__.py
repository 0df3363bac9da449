"""I/O for input tables, results and intermediate data on shared storage."""
