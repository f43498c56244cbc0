"""Spark jobs for a marketplace's order-management data: a Parquet lake, a sales star schema,
analytics, data-quality reports, streaming jobs and models. See the README for the job list."""

__version__ = "0.1.0"
