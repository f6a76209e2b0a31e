"""Helpers for fixed-length arrays, such as those with one value per month or per step."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_array(elements: Iterable[str]) -> str:
    """Build a SQL ``array(...)`` string from the given SQL expressions."""
    return f"array({', '.join(elements)})"


def pivot_sums(pivot_expr: str, pivot_values: Iterable[int], value_expr: str) -> Column:
    """Return an aggregate that sums ``value_expr`` where ``pivot_expr`` equals each of ``pivot_values``.

    This pivots into an array in a single aggregation, whereas grouping and then collecting the sums needs two.
    """
    return F.expr(
        sql_array(
            f"sum(if({pivot_expr} = {pivot_value}, {value_expr}, 0))"
            for pivot_value in pivot_values
        )
    )


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
