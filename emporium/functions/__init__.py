"""Shared Spark column expressions."""

from emporium.functions.expressions import (
    days,
    days_sql,
    haversine_km,
    is_five_star,
    is_one_star,
    money_sum,
    no_nulls,
)

__all__ = ["days", "days_sql", "haversine_km", "is_five_star", "is_one_star", "money_sum", "no_nulls"]
