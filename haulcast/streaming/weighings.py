"""Join the receivals stream with the truck weighings stream.

A stream-stream join pins each key's state to one partition, so a hot ticket would stay in one task permanently.
Instead, both sides are appended to a stored ledger, and each batch is joined with earlier rows on ticket and day,
salted according to the key's current row count on each side. Earlier rows are never rejoined with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import filter_by_period
from haulcast.deliveries.transport import net_scale_weight
from haulcast.errors import InputError
from haulcast.operators.joins import join_dimension
from haulcast.operators.skew import max_group_rows
from haulcast.session import materialised
from haulcast.sources.stored_table import StoredTable, shard_by_id_range
from haulcast.streaming.runner import StreamRun

_MATCH_TOLERANCE = "INTERVAL 2 HOURS"
_JOIN_KEY = ["ticket_no", "day"]


def match_weighings(
    receivals: DataFrame, transportation: DataFrame, run: StreamRun
) -> DataFrame:
    """Append a row for each receival and weighing that share a ticket and are within two hours, in either order."""
    ledger, pairs_table = (
        StoredTable(
            run.spark,
            f"{run.folder}/{name}",
            shard_by_id_range("ticket_no"),
            sorted_by="ticket_no",
        )
        for name in ("ledger", "pairs")
    )
    if ledger.exists() and "day" not in ledger.read().columns:
        raise InputError(
            f"The ledger in {run.folder} is not kept by day. Start the stream in a new output folder."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the pairs first, so the ledger never contains the batch being joined, even on a replay.
        if pairs_table.is_new(batch_id):
            other_side_keys = batch_df.select(
                *_JOIN_KEY, (~F.col("is_weighing")).alias("is_weighing")
            )
            pairs_table.append(
                find_new_pairs(
                    batch_df, ledger.matching(other_side_keys, batch_df.schema)
                ),
                batch_id,
            )
        ledger.append(batch_df, batch_id)

    arrivals = filter_by_period(receivals).select(
        "row_no", "ticket_no", "arrival_utc", "net_weight"
    )
    weighings = transportation.select(
        "ticket_no", "weighed_at", net_scale_weight().alias("scale_weight")
    )
    events = arrivals.unionByName(
        weighings.filter("weighed_at IS NOT NULL"), allowMissingColumns=True
    )
    run.for_each_batch(
        bucket_by_day(events.filter("ticket_no IS NOT NULL")), process_batch
    )
    return pairs_table.read()


def bucket_by_day(events: DataFrame) -> DataFrame:
    """Add ``is_weighing`` and the arrival ``day``. A weighing near midnight gets one row per candidate day."""
    candidate_days = f"array_distinct(array(date(weighed_at - {_MATCH_TOLERANCE}), date(weighed_at + {_MATCH_TOLERANCE})))"
    day_expr = f"explode(nvl2(weighed_at, {candidate_days}, array(date(arrival_utc))))"
    return events.selectExpr(
        "*", "weighed_at IS NOT NULL AS is_weighing", f"{day_expr} AS day"
    )


def find_new_pairs(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return arrival-weighing pairs with at least one side in ``batch_df``. Inputs come from :func:`bucket_by_day`.

    Hot (ticket, day) keys are salted on both sides, and each combination of salts gets its own join key.
    New arrivals are joined with both old and new weighings, and old arrivals only with new ones.
    """
    flagged_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
        history_df.withColumn("is_new", F.lit(False))
    )
    events = materialised(
        flagged_df.withColumn("serial", F.monotonically_increasing_id())
    )
    rows_per_salt = max_group_rows(batch_df.sparkSession)
    salt_counts = [
        F.ceil(F.count(time_col) / rows_per_salt).alias(f"{time_col}_parts")
        for time_col in ("arrival_utc", "weighed_at")
    ]
    hot_keys = (
        events.groupBy(*_JOIN_KEY)
        .agg(*salt_counts)
        .filter("arrival_utc_parts > 1 OR weighed_at_parts > 1")
    )

    def salt_join_side(
        time_col: str, other_time_col: str, *value_cols: str
    ) -> DataFrame:
        return join_dimension(
            events.filter(f"{time_col} IS NOT NULL"), hot_keys, _JOIN_KEY
        ).selectExpr(
            *(*_JOIN_KEY, time_col, *value_cols),
            f"pmod(xxhash64(serial), nvl({time_col}_parts, 1)) AS {time_col}_part",
            f"explode(sequence(0, greatest({other_time_col}_parts, 1) - 1)) AS {other_time_col}_part",
        )

    is_new_join_key = F.expr("explode(if(is_new, array(true, false), array(true)))")
    arrivals = salt_join_side(
        "arrival_utc", "weighed_at", "is_new", "row_no", "net_weight"
    ).withColumn("is_new", is_new_join_key)
    weighings = salt_join_side("weighed_at", "arrival_utc", "is_new", "scale_weight")
    return (
        arrivals.join(
            weighings, [*_JOIN_KEY, "is_new", "arrival_utc_part", "weighed_at_part"]
        )
        .filter(
            f"weighed_at BETWEEN arrival_utc - {_MATCH_TOLERANCE} AND arrival_utc + {_MATCH_TOLERANCE}"
        )
        .select(
            "row_no",
            "ticket_no",
            "arrival_utc",
            "weighed_at",
            "net_weight",
            "scale_weight",
        )
    )
