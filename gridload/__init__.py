"""Spark ETL, rating and audits for an electric utility's customer, meter and billing data."""
