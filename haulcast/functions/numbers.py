"""Column helpers for null and non-finite numeric values.

Spark treats NaN as distinct from null, sorts it above infinity and propagates it through sums, so jobs
convert it to null at ingestion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Cast to double and replace NaN with null."""
    return F.nanvl(col, F.expr("double(NULL)"))


def is_finite(col: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(col) < math.inf


def is_finite_positive(col: Column | str) -> Column:
    """Return true for finite values greater than zero."""
    return is_finite(col) & (as_column(col) > 0)


def is_valid_weight(col: Column | str) -> Column:
    """Return true for values the scorer accepts: finite and non-negative."""
    return is_finite(col) & (as_column(col) >= 0)


def total(col: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))
