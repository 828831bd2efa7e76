"""Query entry points. Each takes a SparkSession and a directory of source tables, and returns a DataFrame."""
