"""Mix documents of several sources into one training set with target shares.

Each source gets a target number of words by its weight. A source whose target
exceeds its size is read in whole passes first; the words still missing come
from documents drawn without replacement, where a document of higher quality is
likelier to be drawn early (Efraimidis-Spirakis sampling: exponential keys
divided by weights, smallest first). Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.tables import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Slices of keys between any key and e times that key. A source's drawing order is summed over slices, and only one
#: slice is sorted.
KEY_SLICES = 4096
#: No source is read more often than this.
MAX_PASSES = 3
SYMBOLS = "#*$%&|<>"

_OWN = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Words of a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def symbol_quality(text: Column) -> Column:
    """Quality weight in (0, 1]: one over one plus symbols per hundred characters."""
    length = F.length(text)
    symbols = length - F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(1 / (1 + 100 * symbols / F.greatest(length, F.lit(1))), F.lit(1.0))


def key_slice(key: Column) -> Column:
    """Slice of a drawing key, in the order of keys.

    Slices are even in the key's logarithm. A quality weight only shifts that,
    so whatever the weights are, a slice gets about 1 / (e * KEY_SLICES) of a
    source's documents at most.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * KEY_SLICES)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int = MAX_PASSES) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size).

    Sources in code point order, null last, take the weights in turn. Together
    the targets make up all words. A target stops at ``max_passes`` times its
    source's size, and what it leaves is shared again by weight; the final
    level (words per unit of weight) is the largest over the sources in the
    order in which they reach their limit.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * float(max_passes)
    filling = Window.orderBy(limit / F.col("weight"), "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        ranked.withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("level", level)
        .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0, quality: Column | None = None
) -> DataFrame:
    """Every document with the number of its words that the mix takes.

    Adds ``size`` (words), ``source_size``, ``target`` (both of the source) and
    ``taken`` (words in the mix, repeats counted); input columns of these names
    are replaced. Whole passes come first. The last document drawn from a
    source is cut where the target is met, so a source's taken words equal its
    target rounded down. ``quality`` is a weight above 0 per document.

    Null texts have size 0 and are never taken. Null sources form one source.
    Keys depend on ``doc_id`` and ``seed`` alone, so reruns agree; repeated rows
    have equal keys and are drawn one after the other.
    """
    quality = symbol_quality(F.col("text")) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = (
        docs.withColumn("_key", -F.log(uniform) / quality)
        .withColumn("size", word_count(F.col("text")))
        .withColumn("_slice", key_slice(F.col("_key")))
    )
    slices = stored(
        keyed.groupBy("source", "_slice").agg(F.sum("size").alias("slice_size")), "mix-slices"
    )
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = targets.withColumn("rest", F.floor(F.col("target") - F.col("passes") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("_slice")
    cuts = (
        slices.withColumn("before", F.sum("slice_size").over(running) - F.col("slice_size"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .where(F.col("before") <= F.col("rest"))
        .groupBy("source")
        .agg(
            F.max_by(F.struct("_slice", "before"), "_slice").alias("cut"),
            *[F.first(c).alias(c) for c in ("source_size", "target", "passes", "rest")],
        )
        .select(
            F.col("source").alias("_source"),
            F.col("cut._slice").alias("_cut"),
            (F.col("rest") - F.col("cut.before")).alias("_room"),
            F.col("passes").alias("_passes"),
            "source_size",
            "target",
        )
    )
    placed = keyed.drop("source_size", "target", "taken").join(
        stored(cuts, "mix-cuts"), F.col("source").eqNullSafe(F.col("_source"))
    )
    in_order = Window.partitionBy("_source").orderBy("_key", "doc_id", "size")
    at_cut = placed.where(F.col("_slice") == F.col("_cut"))
    at_cut = at_cut.withColumn("_drawn", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    drawn_part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_room") - F.col("_drawn") + F.col("size")))
    elsewhere = placed.where(F.col("_slice") != F.col("_cut")).withColumn("_drawn", F.lit(0).cast("long"))
    drawn = F.when(F.col("_slice") == F.col("_cut"), drawn_part).when(F.col("_slice") < F.col("_cut"), F.col("size"))
    mixed = at_cut.unionByName(elsewhere).withColumn(
        "taken", (F.col("_passes") * F.col("size") + F.coalesce(drawn, F.lit(0))).cast("long")
    )
    return mixed.select(*[c for c in docs.columns if c not in _OWN], *_OWN)


def documents_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
