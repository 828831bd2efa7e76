"""Builders for the Spark SQL expression strings used by rules and plans."""
