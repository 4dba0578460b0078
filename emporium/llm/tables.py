"""Intermediate tables of corpus operators, and groups of sorted rows in tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.plans.storage import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    readers know the table's size, so joins with small tables are broadcast.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the groups' offsets, from batches sorted by the number columns ``keys``."""
    kept: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[0] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        table = pa.Table.from_batches(kept)
        offsets = starts(table)
        if len(offsets) > 1:
            yield table.slice(0, offsets[-1]), offsets
            kept = table.slice(offsets[-1]).combine_chunks().to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield table, np.append(starts(table), table.num_rows)
