"""Column expressions shared by the feature, metric and model jobs.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

MICROS_PER_DAY = 86_400_000_000.0
EARTH_RADIUS_KM = 6371.0

# Money is summed as an exact decimal and converted to double once, so a sum
# does not depend on the order in which partitions are combined.
MONEY = DecimalType(18, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional 24-hour days; NULL if either side is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_DAY)


def money_sum(c: str | Column) -> Column:
    """Exact sum to the cent as double; an all-NULL or empty group gives 0."""
    return F.coalesce(F.sum(col(c).cast(MONEY)), F.lit(0).cast(MONEY)).cast(DoubleType())


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (also when ``cond`` is NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_five_star(score: str | Column = "review_score") -> Column:
    return flag(col(score) == 5)


def is_one_star(score: str | Column = "review_score") -> Column:
    return flag(col(score) == 1)


def haversine_km(lng1: str | Column, lat1: str | Column, lng2: str | Column, lat2: str | Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371, longitude first.

    The haversine term is capped at 1 so rounding can never take ``asin`` out
    of its domain; a NULL coordinate gives NULL.
    """
    lon1, la1, lon2, la2 = (F.radians(col(c)) for c in (lng1, lat1, lng2, lat2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def no_nulls(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Predicate: none of ``columns`` (default: all) is NULL."""
    names = columns if columns is not None else df.columns
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def days_sql(start: str, end: str) -> str:
    """The same fractional-day difference as DuckDB SQL text, for statements of query results."""
    return f"(date_diff('microsecond', {start}, {end}) / 86400e6)"
