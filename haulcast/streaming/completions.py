"""Track when each order line reaches its ordered quantity, using the receivals stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import filter_by_period
from haulcast.functions.numbers import is_finite_positive
from haulcast.operators.joins import join_dimension
from haulcast.operators.ordered import accumulate, sum_of
from haulcast.orders.lines import HAS_LINE_KEY, LINE_KEY, get_current_lines
from haulcast.session import materialised
from haulcast.sources.stored_table import StoredTable, shard_by_id_range
from haulcast.streaming.runner import StreamRun

# A summary holds an order line's latest delivery and the delivery that completed it, each with its running total.
_DELIVERY_STRUCT = (
    "struct<arrival_utc: timestamp_ntz, row_no: bigint, received: double>"
)
_SUMMARY_SCHEMA = f"purchase_order_id bigint, item_no int, quantity double, latest {_DELIVERY_STRUCT}, completion {_DELIVERY_STRUCT}"


def track_completions(
    receivals: DataFrame, purchase_orders: DataFrame, run: StreamRun
) -> DataFrame:
    """Maintain a stored table of the first delivery at which each order line reaches its ordered quantity.

    Each batch updates the stored summaries incrementally. Late data can change or retract a completion,
    so all deliveries are also appended to an on-disk ledger, which is reread only for lines with late rows.
    """
    order_lines = materialised(
        get_current_lines(purchase_orders, "quantity").filter(
            is_finite_positive("quantity")
        )
    )
    ledger, summaries = (
        StoredTable(
            run.spark,
            f"{run.folder}/{name}",
            shard_by_id_range("purchase_order_id"),
            sorted_by="purchase_order_id",
        )
        for name in ("ledger", "completions")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the summaries first, so the ledger never contains the batch being summarised, even on a replay.
        if summaries.is_new(batch_id):
            summaries.upsert(
                _summarise_order_lines(
                    _with_delivery_history(batch_df, summaries, ledger), order_lines
                ),
                LINE_KEY,
                batch_id,
            )
        ledger.append(batch_df, batch_id)

    deliveries = filter_by_period(receivals.filter(HAS_LINE_KEY)).select(
        *LINE_KEY, "arrival_utc", "row_no", "net_weight"
    )
    run.for_each_batch(deliveries, process_batch)
    return (
        summaries.read()
        .filter("completion IS NOT NULL")
        .select(*LINE_KEY, "quantity", "completion.*")
        .withColumnsRenamed(
            {"arrival_utc": "completed_at", "received": "weight_at_completion"}
        )
    )


def _with_delivery_history(
    batch_df: DataFrame, summaries: StoredTable, ledger: StoredTable
) -> DataFrame:
    """Union the batch with its lines' history: all earlier deliveries for lines with late rows, else one summary row."""
    if not summaries.exists():
        return batch_df.withColumn("completion", F.lit(None).cast(_DELIVERY_STRUCT))
    earliest_arrivals = batch_df.groupBy(*LINE_KEY).agg(
        F.expr("min(struct(arrival_utc, row_no)) AS earliest")
    )
    existing_summaries = materialised(
        summaries.matching(batch_df.select(*LINE_KEY), _SUMMARY_SCHEMA)
        .join(earliest_arrivals, LINE_KEY)
        .withColumn(
            "is_late", F.expr("earliest <= struct(latest.arrival_utc, latest.row_no)")
        )
    )
    history_df = ledger.matching(
        existing_summaries.filter("is_late").select(*LINE_KEY), batch_df.schema
    )
    previous_totals = existing_summaries.filter("NOT is_late").select(
        *LINE_KEY, "latest.*", "completion"
    )
    return batch_df.unionByName(history_df).unionByName(
        previous_totals.withColumnRenamed("received", "net_weight"), True
    )


def _summarise_order_lines(history_df: DataFrame, order_lines: DataFrame) -> DataFrame:
    running_aggs = {"received": sum_of(F.zeroifnull("net_weight"))}
    delivery_expr = "struct(arrival_utc, row_no, received)"
    completion_expr = f"min({delivery_expr}) FILTER (WHERE received >= quantity AND NOT isnan(received))"
    return (
        accumulate(
            join_dimension(history_df, order_lines, LINE_KEY, "inner"),
            LINE_KEY,
            ["arrival_utc", "row_no"],
            running_aggs,
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.expr("max(quantity) AS quantity"),
            F.expr(f"max({delivery_expr}) AS latest"),
            F.expr(f"nvl(min(completion), {completion_expr}) AS completion"),
        )
    )
