"""Data profiles and data-quality checks, written for any DataFrame.

Each profile is one wide aggregate per table, reshaped into one row per
column with ``inline``; the row-level duplicate count is a second aggregate
over ``distinct()``. Numeric means int, bigint or double; timestamps are not
numeric here.

The exact profile counts distinct values and interpolates quartiles exactly:
different values are counted, dealt out by ranges and found by their running
counts, so no task holds a column's values. ``approximate=True`` swaps in
HyperLogLog distinct counts and quantile sketches of fixed size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from emporium.operators.matching import MATCHING_TABLE_ALL_SELLERS_SQL, MATCHING_TABLE_SQL
from emporium.operators.running import quantiles
from emporium.plans.storage import written
from emporium.sources.schemas import SCHEMAS

NUMERIC_TYPES = (IntegerType, LongType, DoubleType)
PROFILED_TABLES = ("shop_orders", "products", "shoppers", "order_reviews", "order_items")

# Relative standard deviation of the approximate distinct count, and accuracy
# of the quantile sketch (rank error about 1 / accuracy of the count).
APPROX_DISTINCT_RSD = 0.01
APPROX_QUANTILE_ACCURACY = 10_000


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _is_numeric(f.dataType)]


def _q(name: str) -> F.Column:
    return F.col(f"`{name}`")


def _quartiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``column_name`` and exact ``quantiles`` (q1, median, q3) of all numeric columns with values."""
    parts = []
    for table_name, df in tables.items():
        structs = [
            F.struct(F.lit(name).alias("column_name"), _q(name).cast("double").alias("value"))
            for name in _numeric_columns(df)
        ]
        if structs:
            parts.append(df.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*structs))))
    keys = ["table_name", "column_name"]
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, quantiles array<double>")
    values = _union_all(parts).where("value IS NOT NULL")
    counts = written(values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    return quantiles(counts, keys, (0.25, 0.5, 0.75))


def table_profile_of(df: DataFrame, table_name: str, approximate: bool = False) -> DataFrame:
    """One row per column of ``df`` with counts and, for numeric columns, summary statistics.

    The exact profile leaves ``quantiles`` to ``table_profile``, which finds those of all tables together.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    distincts = []
    for i, f in enumerate(fields):
        c = _q(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_miss{i}"))
        if not approximate:
            distincts.append(F.count_distinct(c).alias(f"_dist{i}"))
        if _is_numeric(f.dataType):
            v = c.cast("double")
            if approximate:
                probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
                quart = F.percentile_approx(v, probs, APPROX_QUANTILE_ACCURACY).cast("array<double>")
                aggs.append(quart.alias(f"_quart{i}"))
            aggs += [
                F.min(v).alias(f"_min{i}"),
                F.max(v).alias(f"_max{i}"),
                F.avg(v).alias(f"_mean{i}"),
                F.stddev_samp(v).alias(f"_sd{i}"),
                F.count_if(v == 0).alias(f"_zero{i}"),
            ]
    wide = df.agg(*aggs).withColumn("table_name", F.lit(table_name))
    if distincts:
        # Exact distinct counts run in their own aggregate: Spark evaluates
        # several of them by expanding each row once per column, and the
        # other statistics need not pass through that expansion.
        counted = df.agg(*distincts).withColumn("table_name", F.lit(table_name))
        wide = wide.join(counted, "table_name")

    null_d = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(fields):
        numeric = _is_numeric(f.dataType)
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_miss{i}").cast("bigint").alias("n_missing"),
                (F.lit(None) if approximate else F.col(f"_dist{i}")).cast("bigint").alias("n_distinct"),
                (F.col(f"_min{i}") if numeric else null_d).alias("min_value"),
                (F.col(f"_max{i}") if numeric else null_d).alias("max_value"),
                (F.col(f"_mean{i}") if numeric else null_d).alias("mean"),
                (F.col(f"_sd{i}") if numeric else null_d).alias("stddev"),
                (F.col(f"_quart{i}") if numeric and approximate else F.lit(None).cast("array<double>")).alias("quantiles"),
                (F.col(f"_zero{i}").cast("bigint") if numeric else F.lit(None).cast("bigint")).alias("n_zeros"),
            )
        )
    per_column = wide.select("table_name", F.col("_rows").alias("n_rows"), F.inline(F.array(*structs)))
    if approximate:
        per_column = per_column.drop("n_distinct").join(_approx_distinct(df), "column_name")
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows")).withColumn(
        "table_name", F.lit(table_name)
    )
    return per_column.join(distinct_rows, "table_name").select(
        "table_name",
        "column_name",
        "data_type",
        "n_rows",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("n_duplicate_rows"),
        "n_missing",
        "n_distinct",
        "min_value",
        "max_value",
        "mean",
        "stddev",
        "quantiles",
        "n_zeros",
    )


def _approx_distinct(df: DataFrame) -> DataFrame:
    """Approximate distinct values per column, one sketch per column.

    Spark holds a HyperLogLog sketch as hundreds of aggregation-buffer fields,
    so many sketches side by side in one global aggregate make a very wide
    row. Stacking the columns as (column_name, value) text and grouping by
    column keeps one sketch per group; text keeps values distinct.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), _q(f.name).cast("string").alias("value")) for f in df.schema.fields])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    return long.groupBy("column_name").agg(
        F.approx_count_distinct("value", APPROX_DISTINCT_RSD).cast("bigint").alias("n_distinct")
    )


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: Mapping[str, DataFrame], approximate: bool = False) -> DataFrame:
    """Profiles of the given tables, stacked."""
    profile = _union_all([table_profile_of(df, name, approximate) for name, df in tables.items()])
    if not approximate:
        profile = profile.drop("quantiles").join(_quartiles(tables), ["table_name", "column_name"], "left")
    quartiles = [F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    columns = [name for name in profile.columns if name not in ("quantiles", "n_zeros")]
    return profile.select(*columns, *quartiles, "n_zeros")


def profile_correlations_of(df: DataFrame, table_name: str) -> DataFrame | None:
    """Pearson correlation of each pair of numeric columns, column_a before column_b.

    Each pair uses the rows where both are present; the result is NULL below
    two such rows or when either column is constant on them. None when the
    table has fewer than two numeric columns.
    """
    numeric = _numeric_columns(df)
    pairs = [(a, b) for i, a in enumerate(numeric) for b in numeric[i + 1 :]]
    if not pairs:
        return None
    aggs = []
    for k, (a, b) in enumerate(pairs):
        ca, cb = _q(a).cast("double"), _q(b).cast("double")
        both = ca.isNotNull() & cb.isNotNull()
        # Spark's corr raises on a constant column under ANSI rules; the
        # covariance over the deviations (both over pairwise-complete rows)
        # with try_divide gives NULL there instead.
        pa, pb = F.when(both, ca), F.when(both, cb)
        r = F.try_divide(F.covar_samp(pa, pb), F.stddev_samp(pa) * F.stddev_samp(pb))
        aggs += [F.count_if(both).alias(f"_n{k}"), r.alias(f"_r{k}")]
    wide = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        n, r = F.col(f"_n{k}").cast("bigint"), F.col(f"_r{k}")
        pearson = F.when((n >= 2) & r.isNotNull() & ~F.isnan(r), r)
        structs.append(
            F.struct(
                F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), n.alias("n_pairs"), pearson.alias("pearson")
            )
        )
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*structs)))


def profile_correlations(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [p for name, df in tables.items() if (p := profile_correlations_of(df, name)) is not None]
    return _union_all(parts)


def missing_values_of(df: DataFrame, table_name: str) -> DataFrame:
    """Present and missing counts per column; empty strings are present values."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        aggs += [F.count(c).alias(f"_p{i}"), F.count_if(c.isNull()).alias(f"_m{i}")]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_p{i}").cast("bigint").alias("n_present"),
            F.col(f"_m{i}").cast("bigint").alias("n_missing"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*structs)))


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([missing_values_of(df, name) for name, df in tables.items()])


def missing_by_status(orders: DataFrame) -> DataFrame:
    """Rows and NULL dates per exact order status."""
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("order_approved_at").isNull()).alias("n_missing_approved"),
        F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("n_missing_carrier"),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("n_missing_delivered"),
        F.count_if(F.col("order_estimated_delivery_date").isNull()).alias("n_missing_estimated"),
    )


def detect_timestamp_columns(df: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Per column: values, values that parse as a timestamp in ``fmt``, and the verdict.

    A column is a timestamp column when it has values and every one parses.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        text = _q(f.name).cast("string")
        aggs += [
            F.count(text).alias(f"_v{i}"),
            F.count(F.try_to_timestamp(text, F.lit(fmt))).alias(f"_p{i}"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        nv, npar = F.col(f"_v{i}").cast("bigint"), F.col(f"_p{i}").cast("bigint")
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                nv.alias("n_values"),
                npar.alias("n_parsed"),
                ((nv > 0) & (npar == nv)).alias("is_timestamp"),
            )
        )
    return wide.select(F.inline(F.array(*structs)))


def convert_timestamp_columns(df: DataFrame, detection: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """``df`` with the columns that ``detection`` marks as timestamps parsed to local timestamps.

    Only the verdicts (one boolean per column) reach the driver; they decide
    the output schema.
    """
    detected = {r["column_name"] for r in detection.filter("is_timestamp").select("column_name").collect()}
    return df.select(
        *[
            (F.to_timestamp_ntz(_q(c).cast("string"), F.lit(fmt)).alias(c) if c in detected else _q(c))
            for c in df.columns
        ]
    )


def write_typed(df: DataFrame, path: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Write ``df`` to ``path`` with its timestamp columns converted, and return what was detected per column."""
    detected = detect_timestamp_columns(df, fmt)
    detected = df.sparkSession.createDataFrame(detected.collect(), detected.schema)  # one row per column
    convert_timestamp_columns(df, detected, fmt).write.parquet(path)
    return detected


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column.

    Ties for the most frequent value go to the smallest value. The value
    counts are a partial aggregate, so a very frequent value is combined
    map-side. A column without any value still gets a row (0, 0, NULL, NULL).
    """
    spark = df.sparkSession
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in columns])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    counts = (
        long.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    summary = counts.groupBy("column_name").agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").alias("freq"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        names.join(summary, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
            "top",
            F.col("freq").cast("bigint").alias("freq"),
        )
    )


def key_cardinality(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """All rows and distinct non-NULL keys of one table."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(_q(key)).alias("n_distinct_keys")
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "n_rows", "n_distinct_keys")


def join_cardinality(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows and distinct keys for each (table name, key column, DataFrame)."""
    return _union_all([key_cardinality(df, name, key) for name, key, df in tables])


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

MISSING_BY_STATUS_SQL = """
SELECT order_status, count(*) AS n_rows,
  count(*) FILTER (WHERE order_approved_at IS NULL) AS n_missing_approved,
  count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS n_missing_carrier,
  count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS n_missing_delivered,
  count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS n_missing_estimated
FROM shop_orders GROUP BY order_status
"""

JOIN_CARDINALITY_SQL = f"""
SELECT 'shop_orders' AS table_name, 'order_id' AS key_column, count(*) AS n_rows, count(DISTINCT order_id) AS n_distinct_keys FROM shop_orders
UNION ALL SELECT 'shoppers', 'customer_id', count(*), count(DISTINCT customer_id) FROM shoppers
UNION ALL SELECT 'order_items', 'order_id', count(*), count(DISTINCT order_id) FROM order_items
UNION ALL SELECT 'products', 'product_id', count(*), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'sellers', 'seller_id', count(*), count(DISTINCT seller_id) FROM sellers
UNION ALL SELECT 'matching_table', 'order_id', count(*), count(DISTINCT order_id) FROM ({MATCHING_TABLE_SQL}) m
"""


def _describe_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name,
  (SELECT count({column}) FROM m) AS count,
  (SELECT count(DISTINCT {column}) FROM m) AS n_unique,
  (SELECT {column} FROM m WHERE {column} IS NOT NULL GROUP BY {column}
     ORDER BY count(*) DESC, {column} COLLATE "binary" ASC LIMIT 1) AS top,
  (SELECT count(*) FROM m WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC LIMIT 1) AS freq
"""


DESCRIBE_KEYS_SQL = f"WITH m AS ({MATCHING_TABLE_ALL_SELLERS_SQL}) " + " UNION ALL ".join(
    _describe_sql(c) for c in ("customer_id", "customer_unique_id", "order_id", "product_id", "seller_id")
)

_NUMERIC_NAMES = ("int", "bigint", "double")


def _missing_values_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"count({f.name}) AS n_present, count(*) - count({f.name}) AS n_missing FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _table_profile_sql() -> str:
    parts = []
    for table in PROFILED_TABLES:
        for f in SCHEMAS[table].fields:
            c, kind = f.name, f.dataType.simpleString()
            if kind in _NUMERIC_NAMES:
                stats = (
                    f"CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE), avg({c}), stddev_samp({c}), "
                    f"quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), "
                    f"count(*) FILTER (WHERE {c} = 0)"
                )
            else:
                stats = "NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{kind}' AS data_type, count(*) AS n_rows, "
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_duplicate_rows, "
                f"count(*) - count({c}) AS n_missing, count(DISTINCT {c}) AS n_distinct, {stats} FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _profile_correlations_sql() -> str:
    parts = []
    for table in PROFILED_TABLES:
        numeric = [f.name for f in SCHEMAS[table].fields if f.dataType.simpleString() in _NUMERIC_NAMES]
        for i, a in enumerate(numeric):
            for b in numeric[i + 1 :]:
                both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
                parts.append(
                    f"SELECT '{table}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, "
                    f"count(*) FILTER (WHERE {both}) AS n_pairs, "
                    f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
                    f"AND var_samp({a}) FILTER (WHERE {both}) > 0 AND var_samp({b}) FILTER (WHERE {both}) > 0 "
                    f"THEN covar_samp({a}, {b}) FILTER (WHERE {both}) / "
                    f"sqrt(var_samp({a}) FILTER (WHERE {both}) * var_samp({b}) FILTER (WHERE {both})) END AS pearson "
                    f"FROM {table}"
                )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUES_SQL = _missing_values_sql()
TABLE_PROFILE_SQL = _table_profile_sql()
PROFILE_CORRELATIONS_SQL = _profile_correlations_sql()
