"""Retail analytics on Spark.

Typed loading and data-quality checks, analytical views and aggregate marts,
business measures and rankings, cohort, trend and forecast analyses,
incremental and streaming refresh with alerts, masking and row filtering, and
seeded synthetic data, all written with Spark DataFrame and SQL expressions.

Every analysis takes a :class:`~comptoir.sources.tables.Tables` bundle (or a
folder of Parquet tables) and returns a lazy DataFrame, so Catalyst plans the
whole query and nothing passes through the driver.
"""

from comptoir.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
