"""Order fulfilment metrics: received weight, delivery delays and open backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import (
    filter_deliveries,
    filter_by_period,
    with_arrival_utc,
)
from haulcast.functions.numbers import is_finite, is_finite_positive, total
from haulcast.operators.joins import join_dimension
from haulcast.operators.origins import Origins
from haulcast.orders.lines import (
    HAS_LINE_KEY,
    LINE_KEY,
    NOT_CANCELLED,
    get_current_lines,
    get_latest_version_per_step,
    with_next_step,
)

DELAY_PERCENTS = (20, 50, 80)
MATCH_DAYS = 30


def compute_line_fulfilment(
    purchase_orders: DataFrame, receivals: DataFrame
) -> DataFrame:
    """Return each order line's ordered quantity with its delivery totals and fill rate."""
    receival_totals = (
        with_arrival_utc(receivals.filter(HAS_LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.sum("net_weight").alias("received_weight"),
            F.min("arrival_utc").alias("first_arrival"),
            F.max("arrival_utc").alias("last_arrival"),
        )
    )
    return (
        get_current_lines(purchase_orders, "rm_id", "quantity", "status")
        .join(receival_totals, LINE_KEY, "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("n_deliveries", "received_weight")}
        )
        .withColumn(
            "fill_rate", F.expr("if(quantity > 0, received_weight / quantity, NULL)")
        )
    )


def compute_open_backlog(
    purchase_orders: DataFrame, receivals: DataFrame, snapshots: Origins
) -> DataFrame:
    """Compute the open order weight per material at each snapshot, using only data known at that point in time.

    Versions and deliveries are reduced to one row per line and snapshot at which something changed.
    Only the intervals in which a line is open with an outstanding quantity are then exploded into snapshots.
    """
    line_versions = get_latest_version_per_step(
        purchase_orders, snapshots.passed(F.to_date("modified_at"))
    ).selectExpr(
        *LINE_KEY, "step", "struct(rm_id, quantity, delivery_date, status) AS terms"
    )
    receival_totals = (
        filter_by_period(receivals.filter(HAS_LINE_KEY), end=snapshots.days[-1])
        .groupBy(*LINE_KEY, snapshots.passed(F.to_date("arrival_utc")).alias("step"))
        .agg(F.sum("net_weight").alias("received"))
    )
    cumulative_window = (
        Window.partitionBy(*LINE_KEY)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    intervals = with_next_step(
        line_versions.join(receival_totals, [*LINE_KEY, "step"], "full")
    ).withColumns(
        {
            "terms": F.last("terms", ignorenulls=True).over(cumulative_window),
            "received": F.sum("received").over(cumulative_window),
        }
    )
    return (
        intervals.selectExpr(
            "step",
            "next_step",
            "terms.*",
            "terms.quantity - nvl(received, 0) AS remainder",
        )
        .filter(is_finite("quantity"))
        .filter(
            "status = 'open' AND rm_id IS NOT NULL AND remainder > 0 AND NOT isnan(remainder)"
        )
        .withColumn("snapshot_day", F.explode(snapshots.between("step", "next_step")))
        .groupBy("snapshot_day", "rm_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("remainder").alias("open_weight"),
            F.expr(
                "sum(if(delivery_date < snapshot_day, remainder, 0)) AS overdue_weight"
            ),
        )
    )


def compare_ordered_and_received(
    purchase_orders: DataFrame, receivals: DataFrame
) -> DataFrame:
    """Compute the weight due and received per material and month, with the cumulative shortfall."""
    due_lines = (
        get_current_lines(
            purchase_orders, "rm_id", "quantity", "delivery_date", "status"
        )
        .filter(is_finite_positive("quantity"))
        .filter(f"rm_id IS NOT NULL AND delivery_date IS NOT NULL AND {NOT_CANCELLED}")
        .selectExpr("rm_id", "trunc(delivery_date, 'month') AS month_start", "quantity")
    )
    deliveries = filter_deliveries(receivals).selectExpr(
        "rm_id", "trunc(arrival_day, 'month') AS month_start", "net_weight"
    )
    cumulative_window = Window.partitionBy("rm_id").orderBy("month_start")
    return (
        due_lines.unionByName(deliveries, allowMissingColumns=True)
        .groupBy("rm_id", "month_start")
        .agg(
            total("quantity").alias("ordered_weight"),
            total("net_weight").alias("received_weight"),
        )
        .withColumn(
            "cumulative_shortfall",
            F.sum(F.expr("ordered_weight - received_weight")).over(cumulative_window),
        )
    )


def compute_supplier_delay_percentiles(
    purchase_orders: DataFrame, receivals: DataFrame
) -> DataFrame:
    """Compute exact percentiles of each supplier's delay in days from a histogram with one row per distinct delay."""
    lines = get_current_lines(purchase_orders, "supplier_id", "delivery_date").dropna()
    arrival_counts = (
        filter_by_period(receivals)
        .groupBy(*LINE_KEY, F.to_date("arrival_utc").alias("arrival_day"))
        .count()
    )
    histogram = (
        arrival_counts.join(lines, LINE_KEY)
        .groupBy(
            "supplier_id", F.datediff("arrival_day", "delivery_date").alias("delay")
        )
        .agg(F.sum("count").alias("n"))
    )
    supplier_window = Window.partitionBy("supplier_id")
    return (
        histogram.withColumn(
            "n_through", F.sum("n").over(supplier_window.orderBy("delay"))
        )
        .withColumn("n_all", F.sum("n").over(supplier_window))
        .groupBy("supplier_id")
        .agg(
            F.sum("n").alias("n_deliveries"),
            F.expr("sum(if(delay <= 0, n, 0)) / sum(n) AS on_time_share"),
            *[
                F.expr(
                    f"min(delay) FILTER (WHERE 100 * n_through >= {percentile} * n_all) AS delay_p{percentile}"
                )
                for percentile in DELAY_PERCENTS
            ],
        )
    )


def suggest_order_lines(
    purchase_orders: DataFrame, receivals: DataFrame, max_days: int = MATCH_DAYS
) -> DataFrame:
    """For each unmatched receival, suggest the order line with the same material and supplier and the nearest due date.

    Only the line with the lowest key per due date is a candidate. Candidates are replicated to every date bucket
    they could match, so a single equi-join finds all of a receival's candidates, a few months' worth at most.
    """
    bucket_days = 2 * max_days + 1
    join_keys = ["rm_id", "supplier_id", "stretch"]
    bucket_bounds = ", ".join(
        f"floor((unix_date(delivery_date) + {offset}) / {bucket_days})"
        for offset in (-max_days, max_days)
    )
    candidates = (
        get_current_lines(
            purchase_orders, "rm_id", "supplier_id", "delivery_date", "status"
        )
        .filter(f"delivery_date IS NOT NULL AND {NOT_CANCELLED}")
        .groupBy("rm_id", "supplier_id", "delivery_date")
        .agg(F.min(F.struct(*LINE_KEY)).alias("line"))
        .withColumn("stretch", F.expr(f"explode(sequence({bucket_bounds}))"))
        .groupBy(*join_keys)
        .agg(F.expr("collect_list(struct(delivery_date, line)) AS candidates"))
    )
    unmatched_receivals = join_dimension(
        receivals, purchase_orders.select(*LINE_KEY).distinct(), LINE_KEY, "anti"
    )
    bucketed_receivals = with_arrival_utc(unmatched_receivals).selectExpr(
        "row_no",
        "rm_id",
        "supplier_id",
        "date(arrival_utc) AS arrival_day",
        f"floor(unix_date(date(arrival_utc)) / {bucket_days}) AS stretch",
    )
    candidate_distances = "transform(candidates, c -> struct(abs(datediff(arrival_day, c.delivery_date)) AS days, c AS found))"
    nearest_candidate = F.expr(
        f"array_min(filter({candidate_distances}, c -> c.days <= {max_days:d})).found"
    )
    return (
        join_dimension(bucketed_receivals, candidates, join_keys)
        .withColumn("nearest", nearest_candidate)
        .selectExpr(
            "row_no",
            "nearest.line.purchase_order_id AS matched_order_id",
            "nearest.line.item_no AS matched_item_no",
            "datediff(arrival_day, nearest.delivery_date) AS days_late",
        )
    )
