"""Data quality checks for invalid rows and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import time_status, with_arrival_utc
from haulcast.functions.arrays import sql_array
from haulcast.orders.lines import LINE_KEY

_ROW_QUALITY_CHECKS = {
    "n_no_material": "rm_id IS NULL",
    "n_missing_time": "time_status = 'missing'",
    "n_malformed_time": "time_status = 'malformed'",
    "n_missing_weight": "net_weight IS NULL",
    "n_nonpositive_weight": "net_weight <= 0",
    "n_no_order": "purchase_order_id IS NULL OR item_no IS NULL",
}


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every row of table ``child`` matches a row in ``parent`` on the integer columns ``keys``."""

    name: str
    child: str
    parent: str
    keys: Sequence[str]


FOREIGN_KEYS = (
    ForeignKey("receival_material", "receivals", "materials", ["rm_id"]),
    ForeignKey("receival_order", "receivals", "purchase_orders", LINE_KEY),
    ForeignKey("order_material", "purchase_orders", "materials", ["rm_id"]),
    ForeignKey("transport_receival", "transportation", "receivals", ["ticket_no"]),
    ForeignKey("mapping_receival", "prediction_mapping", "receivals", ["rm_id"]),
    ForeignKey("solution_mapping", "solution", "prediction_mapping", ["id"]),
)


def count_quality_issues(receivals: DataFrame) -> DataFrame:
    """Count the rows per supplier that the jobs would drop, treat as zero or double-count."""
    dedup_columns = [name for name in receivals.columns if name != "row_no"]
    distinct_rows = receivals.groupBy(*dedup_columns).agg(
        F.count("*").alias("n_copies")
    )
    return (
        with_arrival_utc(distinct_rows)
        .withColumn("time_status", time_status())
        .groupBy("supplier_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            *[
                F.expr(f"sum(if({condition}, n_copies, 0)) AS {name}")
                for name, condition in _ROW_QUALITY_CHECKS.items()
            ],
            F.expr("sum(n_copies - 1) AS n_resent"),
        )
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count null-key and orphaned child rows for each foreign key.

    Each table is scanned once for all its foreign keys. Child and parent keys are unioned and
    matched in a single aggregation.
    """
    key_columns = [f"key_{i}" for i in range(max(len(fk.keys) for fk in foreign_keys))]

    def build_key_struct(fk_index: int, keys: Sequence[str], n_children: int) -> str:
        padded_keys = [*keys, *["0"] * (len(key_columns) - len(keys))]
        key_fields = ", ".join(
            f"bigint({key}) AS {column}"
            for key, column in zip(padded_keys, key_columns)
        )
        return (
            f"struct({fk_index} AS link_no, {key_fields}, {n_children} AS n_children)"
        )

    key_dfs = []
    for name, table in tables.items():
        key_structs = [
            build_key_struct(i, fk.keys, 1)
            for i, fk in enumerate(foreign_keys)
            if fk.child == name
        ]
        key_structs += [
            build_key_struct(i, fk.keys, 0)
            for i, fk in enumerate(foreign_keys)
            if fk.parent == name
        ]
        if key_structs:
            key_dfs.append(table.selectExpr(f"inline({sql_array(key_structs)})"))
    # A null-key placeholder parent matches nothing, but keeps a foreign key in the report when its tables are empty.
    placeholders = sql_array(
        build_key_struct(i, ["NULL"], 0) for i in range(len(foreign_keys))
    )
    key_dfs.append(key_dfs[0].sparkSession.sql(f"SELECT inline({placeholders})"))

    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("link_no", *key_columns)
        .agg(
            F.expr("sum(n_children) AS n_children"),
            F.expr("min(n_children) = 0 AS has_parent"),
        )
        .withColumn(
            "is_null",
            F.expr(" OR ".join(f"{column} IS NULL" for column in key_columns)),
        )
        .groupBy(
            F.get(F.lit([fk.name for fk in foreign_keys]), "link_no").alias("link")
        )
        .agg(
            F.expr("sum(n_children) AS n_rows"),
            F.expr("sum(if(is_null, n_children, 0)) AS n_null_key"),
            F.expr("sum(if(is_null OR has_parent, 0, n_children)) AS n_orphan_rows"),
            F.expr("count_if(NOT (is_null OR has_parent)) AS n_orphan_keys"),
        )
    )
