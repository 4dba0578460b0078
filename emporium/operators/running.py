"""Running totals in one order over a whole table, and what follows from them: order statistics and ranks.

A window without partitions would gather the table in one task. Here rows are
dealt out by ranges of the order instead, and each range's rows are totalled
within their own task; what came before a range follows from the other ranges'
totals, which are one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.plans.storage import written


def running_totals(df: DataFrame, order: Sequence[str], totals: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``<name>_until`` for each of ``totals``: its sum over the rows up to and including this one.

    Rows are taken in ascending ``order``, which must tell all rows of a ``by``
    group apart, and each ``by`` group is summed on its own. Neither may hold
    NULLs. The dealt rows are written once: ranges come from a sample of the
    rows, so a second run of the same plan could draw them elsewhere.
    """
    placed = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    placed = written(placed, "running-totals")
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # At most one row per range and group that has rows there.
    ranges = placed.groupBy("_range", *by).agg(*[F.sum(name).alias(f"_{name}") for name in totals])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("_range", *by, *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in totals])
    summed = placed.select("*", *[F.sum(name).over(within).alias(f"{name}_until") for name in totals])
    joined = summed.join(before, ["_range", *by])
    until = [
        (F.col(f"{name}_until") + F.coalesce(f"_{name}", F.lit(0))).alias(f"{name}_until") for name in totals
    ]
    return joined.select(*df.columns, *until)


def quantiles(counts: DataFrame, by: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """Exact quantiles of each ``by`` group, interpolated linearly between neighbours, as ``quantiles``.

    ``counts`` has one row per group and different ``value`` (double) with ``n``,
    how often it occurs.
    """
    placed = running_totals(counts.select(*by, "value", "n"), ["value"], ["n"], by)
    sizes = counts.groupBy(*by).agg(F.sum("n").alias("_size"))
    rows = placed.join(sizes, list(by))

    def at(position) -> F.Column:
        # The value that holds a position, counted from 0.
        return F.max(F.when((F.col("n_until") > position) & (F.col("n_until") - F.col("n") <= position), F.col("value")))

    found = []
    for share in shares:
        position = (F.col("_size") - 1) * F.lit(share)
        low, high = F.floor(position), F.ceil(position)
        # All rows of a group have the same size, so any of them gives the weight.
        weight = F.max(position - low)
        found.append((1 - weight) * at(low) + weight * at(high))
    return rows.groupBy(*by).agg(F.array(*found).alias("quantiles"))


def mean_ranks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``counts`` (see ``quantiles``) with ``rank``: the mean place of the value's rows in their group, from 1."""
    placed = running_totals(counts.select(*by, "value", "n"), ["value"], ["n"], by)
    return placed.select(*by, "value", "n", (F.col("n_until") - (F.col("n") - 1) / 2).alias("rank"))
