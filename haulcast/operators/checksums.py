"""Content checksums for rows and DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_checksum(rows: DataFrame) -> Column:
    """Hash all columns of a row. Spark's hash functions skip nulls, so a null mask is hashed too."""
    columns = [F.col(f"`{name}`") for name in sorted(rows.columns)]
    return F.xxhash64(F.array(*(column.isNull() for column in columns)), *columns)


def checksum(rows: DataFrame) -> str:
    """Return a checksum of all rows, including duplicates, that is independent of row order and partitioning."""
    n_rows, hash_sum = rows.agg(
        F.count("*"), F.sum(row_checksum(rows).cast("decimal(28, 0)"))
    ).first()
    return f"{n_rows} rows, checksum {int(hash_sum or 0) % 2**64:016x}"
