"""Headed delimited text: typed reads bound by header name, and faithful writes.

Reading binds each declared column by its header name, whatever the column
order in the file; columns the schema does not know are kept as text. Every
field is read as text first, so the missing-value markers can be nulled in
any column before it is typed, and a value that does not parse as its type
fails the job instead of quietly becoming NULL.

Quoted fields may hold separators, doubled quotes and line breaks. Such a
file cannot be split at arbitrary byte offsets, so ``multiLine`` reads give
one task per file; large tables should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from emporium.sources.schemas import SCHEMAS

# Field texts read as missing, compared exactly (the common spreadsheet and
# data-frame markers for "no value").
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Tables with free-text fields that may hold quoted line breaks.
MULTILINE_TABLES = frozenset({"order_reviews"})


def _csv_reader(spark: SparkSession, sep: str, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)  # a file whose columns stand in another order fails
    )


def read_header(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False) -> list[str]:
    """Column names from the header line of the delimited files at ``path``."""
    return _csv_reader(spark, sep, multiline).csv(path).columns


def read_text_fields(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """Every field as text, columns named and ordered as in the header."""
    header = read_header(spark, path, sep, multiline)
    text_schema = StructType([StructField(name, StringType(), True) for name in header])
    return _csv_reader(spark, sep, multiline).schema(text_schema).csv(path)


def null_markers(c: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """NULL where the text equals a missing marker exactly, else the text."""
    return F.when(c.isin(*markers), F.lit(None).cast(StringType())).otherwise(c)


def strict_cast(c: Column, dtype: DataType, name: str) -> Column:
    """Cast text to ``dtype``; a non-NULL value that does not parse fails the job."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, TimestampNTZType):
        # The check only tells valid from invalid text; the value itself is
        # parsed as local time, so no zone conversion can shift it.
        parsed = F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT))
        check = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    elif isinstance(dtype, TimestampType):
        parsed = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
        check = parsed
    else:
        parsed = c.try_cast(dtype)
        check = parsed
    message = F.concat(F.lit(f"cannot parse column {name} as {dtype.simpleString()}: "), c)
    return F.when(c.isNotNull() & check.isNull(), F.raise_error(message).cast(dtype)).otherwise(parsed)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    sep: str = ",",
    multiline: bool = True,
    markers: tuple[str, ...] = MISSING_MARKERS,
) -> DataFrame:
    """Read headed text into ``schema``'s columns and types, bound by header name.

    Declared columns absent from the header come back NULL; header columns
    the schema does not declare follow as text.
    """
    raw = read_text_fields(spark, path, sep, multiline)
    present = set(raw.columns)
    declared = {f.name for f in schema.fields}
    typed = []
    for field in schema.fields:
        if field.name in present:
            typed.append(strict_cast(null_markers(F.col(f"`{field.name}`"), markers), field.dataType, field.name).alias(field.name))
        else:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [null_markers(F.col(f"`{c}`"), markers).alias(c) for c in raw.columns if c not in declared]
    return raw.select(*typed, *extra)


def read_csv_catalog(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every marketplace table from ``<root>/<name>/``, one folder of headed CSV each."""
    return {
        name: read_typed_csv(spark, f"{root.rstrip('/')}/{name}", schema, multiline=name in MULTILINE_TABLES)
        for name, schema in SCHEMAS.items()
    }


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write headed delimited text that ``read_typed_csv`` reads back unchanged.

    Fields holding the separator, a quote or a line break are quoted, quotes
    are doubled, NULL is an empty field, and surrounding spaces are kept
    (Spark's writer would trim them by default).
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_numeric_table(spark: SparkSession, path: str, sep: str = ";", target: str = "target") -> DataFrame:
    """A headed delimited file of numbers as an all-double table with a ``target`` column.

    Any field that is not a number, an empty one included, fails the job.
    """
    raw = read_text_fields(spark, path, sep, multiline=False)
    if target not in raw.columns:
        raise ValueError(f"no column {target!r} in {path}")
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        parsed = c.try_cast(DoubleType())
        message = F.concat(F.lit(f"not a number in column {name}: "), F.coalesce(c, F.lit("<empty>")))
        cols.append(F.when(parsed.isNull(), F.raise_error(message).cast(DoubleType())).otherwise(parsed).alias(name))
    return raw.select(*cols)
