"""The table catalog: lazy, typed DataFrames of the nine marketplace tables.

A ``Catalog`` maps a table name to a DataFrame. Nothing is read until an
action runs, so a job that uses three tables scans three, and Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.schemas import SCHEMAS

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class Catalog(Mapping[str, DataFrame]):
    """Named DataFrames of the marketplace tables."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    @classmethod
    def from_parquet(cls, spark: SparkSession, tables_dir: str) -> Catalog:
        """Bind ``<tables_dir>/<name>.parquet`` for every table, with declared types."""
        return cls(
            {
                name: spark.read.schema(schema).parquet(os.path.join(tables_dir, f"{name}.parquet"))
                for name, schema in SCHEMAS.items()
            }
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> Catalog:
        """A copy with some tables swapped, e.g. a filtered or streamed one."""
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(merged)

    def register_views(self) -> None:
        """Expose every table as a temporary view for ``spark.sql``."""
        for name, df in self._tables.items():
            df.createOrReplaceTempView(name)
