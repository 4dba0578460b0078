"""How columns hang together: association within a table, and references across tables, found without being told.

Both start from counts of different values, made within tasks first. So a value
that many rows share is one row afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

from emporium.operators.running import mean_ranks
from emporium.plans.storage import written

NUMBER_TYPES = (IntegerType, LongType, DoubleType)
KEY_TYPES = (StringType, IntegerType, LongType)
PAIR = ["table_name", "column_a", "column_b"]


def _names(df: DataFrame, types: tuple[type[DataType], ...]) -> list[str]:
    return [field.name for field in df.schema.fields if isinstance(field.dataType, types)]


def _pairs(df: DataFrame, types: tuple[type[DataType], ...]) -> list[tuple[str, str]]:
    return list(combinations(_names(df, types), 2))


def _cells(tables: Mapping[str, DataFrame], types: tuple[type[DataType], ...], kind: str) -> DataFrame | None:
    """The cells of every column pair's contingency table: values ``a`` and ``b``, both present, and their rows ``n``."""
    parts = []
    for table, df in tables.items():
        if not _pairs(df, types):
            continue
        structs = [
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.col(f"`{a}`").cast(kind).alias("a"),
                F.col(f"`{b}`").cast(kind).alias("b"),
            )
            for a, b in _pairs(df, types)
        ]
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*structs))))
    if not parts:
        return None
    present = reduce(DataFrame.union, parts).where("a IS NOT NULL AND b IS NOT NULL")
    return written(present.groupBy(*PAIR, "a", "b").agg(F.count(F.lit(1)).alias("n")), "column-pairs")


def _side(cells: DataFrame, side: str) -> DataFrame:
    return cells.groupBy(*PAIR, F.col(side).alias("value")).agg(F.sum("n").alias("n"))


def rank_correlations(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Spearman's correlation of every pair of number columns; None if no table has two.

    Ranks run over the rows where both are present, and equal values share their
    mean rank. ``strength`` is NULL below two such rows or if a column is constant.
    """
    cells = _cells(tables, NUMBER_TYPES, "double")
    if cells is None:
        return None
    sides = _side(cells, "a").withColumn("side", F.lit("a")).union(_side(cells, "b").withColumn("side", F.lit("b")))
    sides = written(sides, "column-sides")
    ranks = written(mean_ranks(sides, [*PAIR, "side"]), "column-ranks")
    sizes = sides.where("side = 'a'").groupBy(*PAIR).agg(F.sum("n").alias("n_pairs"))
    # Ranks have the mean (n + 1) / 2, so sums of products need no second pass.
    ranks = ranks.join(sizes, PAIR).withColumn("rank", F.col("rank") - (F.col("n_pairs") + 1) / 2)
    spread = ranks.groupBy(*PAIR, "n_pairs").pivot("side", ["a", "b"]).agg(F.sum(F.col("n") * F.pow("rank", F.lit(2))))

    def of(side: str) -> DataFrame:
        return ranks.where(F.col("side") == side).select(*PAIR, F.col("value").alias(side), F.col("rank").alias(f"rank_{side}"))

    # Only one side is looked up per cell; the other meets sums that have one row per value.
    by_b = cells.join(of("a"), [*PAIR, "a"]).groupBy(*PAIR, "b").agg(F.sum(F.col("n") * F.col("rank_a")).alias("rank_a"))
    shared = by_b.join(of("b"), [*PAIR, "b"]).groupBy(*PAIR).agg(F.sum(F.col("rank_a") * F.col("rank_b")).alias("shared"))
    strength = F.try_divide(F.col("shared"), F.sqrt("a") * F.sqrt("b"))
    # Rounding may take a perfect correlation past 1.
    within = F.when(F.abs(strength) > 1, F.signum(strength)).otherwise(strength)
    return spread.join(shared, PAIR).select(*PAIR, "n_pairs", within.alias("strength"))


def text_associations(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Bias-corrected Cramér's V of every pair of text columns, over rows with both; None if no table has two.

    ``strength`` is NULL below two such rows, and if a column is constant or
    different in every row.
    """
    cells = _cells(tables, (StringType,), "string")
    if cells is None:
        return None
    side_a = written(_side(cells, "a"), "column-sides").select(*PAIR, F.col("value").alias("a"), F.col("n").alias("n_a"))
    by_b = cells.join(side_a, [*PAIR, "a"]).groupBy(*PAIR, "b").agg(
        F.sum("n").alias("n_b"), F.sum(F.col("n") * F.col("n") / F.col("n_a")).alias("share")
    )
    right = by_b.groupBy(*PAIR).agg(
        F.sum("n_b").alias("n"), F.count(F.lit(1)).alias("k"), (F.sum(F.col("share") / F.col("n_b")) - 1).alias("c")
    )
    n, k, r, c = (F.col(name) for name in "nkrc")
    expected = F.try_divide((r - 1) * (k - 1), n - 1)
    least = F.least(F.try_divide((r - 1) * (n - r), n - 1), F.try_divide((k - 1) * (n - k), n - 1))
    strength = F.sqrt(F.try_divide(F.greatest(F.lit(0.0), c - expected), least))
    usable = (n >= 2) & (r > 1) & (k > 1) & (r < n) & (k < n)
    left = side_a.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("r"))
    return right.join(left, PAIR).select(*PAIR, n.alias("n_pairs"), F.when(usable, strength).alias("strength"))


def column_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Both measures for every column pair of each table, ``column_a`` before ``column_b`` in table order.

    A pair whose columns are never present together has ``n_pairs`` 0.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for measure, types, measured in (
        ("spearman", NUMBER_TYPES, rank_correlations),
        ("cramers_v", (StringType,), text_associations),
    ):
        found = measured(tables)
        if found is not None:
            names = [(table, a, b) for table, df in tables.items() for a, b in _pairs(df, types)]
            pairs = spark.createDataFrame(names, "table_name string, column_a string, column_b string")
            parts.append(pairs.join(found, PAIR, "left").withColumn("measure", F.lit(measure)))
    return reduce(DataFrame.unionByName, parts).select(
        *PAIR, "measure", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "strength"
    )


def reference_discovery(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ordered pairs of columns that share a value: how many of the child's values the parent holds.

    Text is compared with text, whole numbers with whole numbers. Every value is
    reduced to the set of columns that hold it, and equal sets are counted before
    pairs are formed, so work grows with the values, not with the pairs.
    """
    parts, sizes = [], []
    for table, df in tables.items():
        names = _names(df, KEY_TYPES)
        if not names:
            continue
        structs = [
            F.struct(
                F.struct(F.lit(table).alias("table"), F.lit(name).alias("column")).alias("place"),
                F.col(f"`{name}`").cast("string").alias("value"),
                F.lit(isinstance(df.schema[name].dataType, StringType)).alias("is_text"),
            )
            for name in names
        ]
        parts.append(df.select(F.inline(F.array(*structs))))
        missing = [F.struct(F.lit(name).alias("column"), F.count_if(F.col(f"`{name}`").isNull()).alias("missing")) for name in names]
        different = df.distinct().agg(F.count(F.lit(1)).alias("rows"), F.array(*missing).alias("missing"))
        sizes.append(different.select(F.lit(table).alias("table"), "rows", F.inline("missing")))
    held = reduce(DataFrame.union, parts).where("value IS NOT NULL").distinct()
    sets = held.groupBy("is_text", "value").agg(F.sort_array(F.collect_set("place")).alias("places"))
    sets = written(sets.groupBy("places").agg(F.count(F.lit(1)).alias("n")), "column-sets")
    n_values = sets.select(F.explode("places").alias("place"), "n").groupBy("place").agg(F.sum("n").alias("n_values"))
    shared = (
        sets.select("places", "n", F.explode("places").alias("child"))
        .select("child", "n", F.explode("places").alias("parent"))
        .where("child != parent")
        .groupBy("child", "parent")
        .agg(F.sum("n").alias("n_found"))
    )
    keys = reduce(DataFrame.union, sizes).select(F.struct("table", "column").alias("parent"), "rows", "missing")
    parents = n_values.withColumnRenamed("place", "parent").join(keys, "parent").select(
        "parent", ((F.col("missing") == 0) & (F.col("n_values") == F.col("rows"))).alias("parent_is_key")
    )
    children = n_values.withColumnRenamed("place", "child")
    return shared.join(children, "child").join(parents, "parent").select(
        F.col("child.table").alias("child_table"),
        F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"),
        F.col("parent.column").alias("parent_column"),
        "n_values",
        "n_found",
        (F.col("n_found") / F.col("n_values")).alias("coverage"),
        "parent_is_key",
    )
