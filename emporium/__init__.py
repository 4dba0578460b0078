"""Marketplace analytics on Spark.

Feature tables per order, seller, product and review; delivery, distance and
satisfaction measures; monthly metrics; data-quality profiles; and wait-time
models, all written as Spark DataFrame jobs over nine marketplace tables.
"""

from emporium.sources.catalog import TABLE_NAMES, Catalog

__all__ = ["Catalog", "TABLE_NAMES"]
