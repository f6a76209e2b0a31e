"""Exact column-level profiling for a set of tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.arrays import sql_array
from haulcast.session import materialised, session_settings, create_small_dataframe

# A task keeps every distinct value it reads in memory, at about twenty times the value's on-disk size.
_TASK_BYTES = 8 << 20


def small_row_groups() -> dict[str, str]:
    """Return session settings for writing tables that will be profiled. A task cannot read less than one row group."""
    return {"parquet.block.size": str(_TASK_BYTES // 2)}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per table and column, plus character counts for string columns.

    Each cell is unpivoted into a narrow row with one slot per data type, and all are counted in one aggregation.
    This takes half as long as one ``count(DISTINCT ...)`` per column, whose expanded rows are as wide as the table.
    Counts are computed eagerly, in tasks that stay small for tables written with :func:`small_row_groups`.
    """
    columns = [
        (table, name, sql_type)
        for table, df in tables.items()
        for name, sql_type in df.dtypes
    ]
    sql_types = dict.fromkeys(["string", *(sql_type for _, _, sql_type in columns)])
    slots = {sql_type: f"slot_{i}" for i, sql_type in enumerate(sql_types)}

    def unpivot_table(table: str) -> DataFrame:
        cell_exprs = [
            _cell_struct_expr(i, name, sql_type, slots)
            for i, (source_table, name, sql_type) in enumerate(columns)
            if source_table == table
        ]
        return tables[table].selectExpr(f"inline({sql_array(cell_exprs)})")

    all_cells = reduce(DataFrame.unionByName, map(unpivot_table, tables))
    counts = (
        all_cells.groupBy("column_no", *slots.values())
        .count()
        .withColumn(
            "is_null",
            F.expr(" AND ".join(f"{slot} IS NULL" for slot in slots.values())),
        )
        .groupBy("column_no")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(is_null, count, 0)) AS n_null"),
            F.expr("count_if(NOT is_null) AS n_distinct"),
            F.expr(f"sum(count * length({slots['string']})) AS n_chars"),
        )
    )
    metadata_rows = [
        (i, table.lower(), name.lower(), sql_type)
        for i, (table, name, sql_type) in enumerate(columns)
    ]
    schema = "column_no int, table_name string, column_name string, type string"
    metadata_df = create_small_dataframe(counts.sparkSession, metadata_rows, schema)
    return metadata_df.join(
        _count_in_small_tasks(counts, all_cells), "column_no", "left"
    ).selectExpr(
        "table_name",
        "column_name",
        *[
            f"nvl({count_col}, 0) AS {count_col}"
            for count_col in ("n_rows", "n_null", "n_distinct")
        ],
        "if(type = 'string', nvl(n_chars, 0), NULL) AS n_chars",
    )


def _count_in_small_tasks(counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Materialise ``counts`` from small input splits of ``cells``, with at least one shuffle partition per split."""
    spark = counts.sparkSession
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": str(_TASK_BYTES),
        # Let AQE coalesce only nearly empty partitions.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES // 8),
    }
    with session_settings(spark, partition_settings):
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            cells.rdd.getNumPartitions(),
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            return materialised(counts)


def _cell_struct_expr(
    column_no: int, column_name: str, column_type: str, slots: Mapping[str, str]
) -> str:
    values = {
        slot: (
            f"`{column_name}`"
            if sql_type == column_type
            else f"cast(NULL AS {sql_type})"
        )
        for sql_type, slot in slots.items()
    }
    fields = ", ".join(f"{value} AS {slot}" for slot, value in values.items())
    return f"struct({column_no} AS column_no, {fields})"
