"""Batch jobs that write tables: the four feature tables, CSV exports and typed loads.

Every table is written as a new committed snapshot (see ``storage``), so a
rerun after a stop part way replaces each table whole: readers see either
the previous complete table or the new complete one, never a mix.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from emporium.operators import matching, orders, products, reviews, sellers
from emporium.plans import storage
from emporium.sources.catalog import Catalog
from emporium.sources.text import read_csv_catalog, read_typed_csv, write_csv

FEATURE_TABLES = ("order_features", "seller_features", "product_features", "review_features")


def feature_table_queries(cat: Catalog, bridge: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four feature tables of one catalog, sharing one bridge table."""
    return {
        "order_features": orders.order_training_data(cat),
        "seller_features": sellers.seller_training_data(cat, bridge),
        "product_features": products.product_training_data(cat, bridge),
        "review_features": reviews.review_training_data(cat),
    }


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each DataFrame as a new snapshot of its table; one row per table with its row count.

    The count is taken from the written table, so it is the number of rows a
    reader of that table will see.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = storage.write_snapshot(df, root, name)
        return name, spark.read.parquet(path).count()

    # The tables are independent, so their jobs are submitted together and
    # share the cluster instead of queueing one after another.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        counts = list(pool.map(write, tables.items()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def build_feature_tables(spark: SparkSession, cat: Catalog, root: str) -> DataFrame:
    """Build and write the order, seller, product and review feature tables under ``root``.

    The bridge table feeds both the seller and the product tables; it is
    written once to the shared checkpoint folder so neither recomputes its
    four joins.
    """
    storage.checkpoint_root(spark)
    bridge = matching.matching_table(cat).checkpoint(eager=True)
    return write_tables(spark, feature_table_queries(cat, bridge), root)


def export_matching_csv(spark: SparkSession, cat: Catalog, path: str) -> DataFrame:
    """Write the bridge table as headed CSV at ``path`` and return the rows read back from it."""
    write_csv(matching.matching_table(cat), path)
    text = StructType([StructField(c, StringType(), True) for c in matching.BRIDGE_COLUMNS])
    return read_typed_csv(spark, path, text, multiline=False, markers=("",))


def load_csv_catalog(spark: SparkSession, csv_root: str, out_root: str) -> DataFrame:
    """Read the nine tables from ``<csv_root>/<name>/`` and write each typed table under ``out_root``.

    Returns one row per table: its name, rows and columns as written.
    """
    rows = []
    for name, df in read_csv_catalog(spark, csv_root).items():
        path = storage.write_snapshot(df, out_root, name)
        written = spark.read.parquet(path)
        rows.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

FEATURE_TABLES_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) q) AS n_rows"
    for name, sql in (
        ("order_features", orders.ORDER_TRAINING_DATA_SQL),
        ("seller_features", sellers.SELLER_TRAINING_DATA_SQL),
        ("product_features", products.PRODUCT_TRAINING_DATA_SQL),
        ("review_features", reviews.REVIEW_TRAINING_DATA_SQL),
    )
)

MATCHING_CSV_EXPORT_SQL = matching.MATCHING_TABLE_SQL
