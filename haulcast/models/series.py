"""Build the time series shared by the forecast models and map their output back to forecast ids.

Time is bucketed into 30-day steps relative to a forecast origin. A model takes a material's past steps and its
order book, and predicts the delivered weight in each future step. The forecast for any period is a sum over
steps, so it never decreases as the period grows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import DELIVERY_INPUT_COLUMNS
from haulcast.forecasting.features import sum_weights_by_window
from haulcast.functions.arrays import array_sum, sql_array, pivot_sums
from haulcast.functions.numbers import nan_to_null
from haulcast.operators.checksums import checksum
from haulcast.operators.joins import join_dimension
from haulcast.operators.origins import Origins
from haulcast.orders.lines import NOT_CANCELLED, get_line_spans
from haulcast.session import (
    reliable_checkpoint,
    run_in_parallel,
    materialised,
    get_parallelism,
)

STEP_DAYS = 30
PAST_STEPS = 12
SEASON_STEPS = 5
ORIGIN_STEP_MONTHS = 2
# Far above any real load or order. Larger values are data errors that would dominate a model fit.
MAX_PLAUSIBLE_KG = 1e15

_DAYS_BACK = PAST_STEPS * STEP_DAYS
# An order counts in the step it is due and, as overdue, in the next. The step after that is unaffected.
_STEPS_AFTER_ORDER = 2
_ENOUGH_TASKS = 128

_log = logging.getLogger(__name__)


def nullify_implausible_weights(
    receivals: DataFrame,
    purchase_orders: DataFrame,
    max_weight: float = MAX_PLAUSIBLE_KG,
) -> tuple[DataFrame, DataFrame]:
    """Set weights and quantities with an absolute value of at least ``max_weight`` to null in both tables.

    Logs a warning with their count. If there are none, returns the original DataFrame objects.
    """

    def is_implausible(column: str) -> Column:
        return F.abs(nan_to_null(column)) >= max_weight

    def nullify_implausible(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, F.when(~is_implausible(column), F.col(column)))

    weights = receivals.select("net_weight").union(purchase_orders.select("quantity"))
    if not (n_implausible := weights.filter(is_implausible("net_weight")).count()):
        return receivals, purchase_orders
    _log.warning(
        "Leaving out %d weights and quantities of %g kg or more",
        n_implausible,
        max_weight,
    )
    return nullify_implausible(receivals, "net_weight"), nullify_implausible(
        purchase_orders, "quantity"
    )


def material_series(
    daily: DataFrame,
    purchase_orders: DataFrame,
    cutoff: date,
    wanted: DataFrame | None = None,
    n_steps: int = SEASON_STEPS,
    *,
    only_cutoff: bool = False,
) -> DataFrame:
    """Build one row per material and ``origin`` up to ``cutoff``, from daily totals and orders before that date.

    Origins go back to the first delivery, so training covers the full history. For inference alone, set
    ``only_cutoff``. The inputs should first be cleaned with :func:`nullify_implausible_weights`.

    ``delivered`` holds the weight of the past steps, oldest first. ``due`` and ``open`` hold the ordered
    and the outstanding quantity of the past and future steps, as of the origin. ``outcome`` holds
    the weight of the ``n_steps`` future steps, of which the first ``n_known`` end by the cutoff. The materials in
    ``wanted`` get a row at the cutoff even if they have no deliveries or orders.
    """
    daily = materialised(daily.filter(F.col("arrival_day") < cutoff))
    origins = Origins.back_to(
        daily.agg(F.min("arrival_day")).first()[0] or cutoff, cutoff, ORIGIN_STEP_MONTHS
    )
    first_origin = origins.days[0]
    origins = Origins((cutoff,)) if only_cutoff else origins
    steps = range(PAST_STEPS + n_steps)
    order_book = _aggregate_order_book(purchase_orders, origins, steps, wanted)

    def weight_array_expr(step_range: range) -> str:
        return sql_array(f"greatest(weight_{step}, 0)" for step in step_range)

    series = (
        _aggregate_delivery_history(daily, origins, steps)
        .join(order_book, ["origin", "rm_id"], "full")
        .selectExpr(
            "origin",
            "rm_id",
            f"nvl(days_idle, datediff(origin, DATE '{first_origin}') + {_DAYS_BACK}) AS days_idle",
            *[
                f"nvl({column}, 0) AS {column}"
                for column in ("n_days_year", "n_days_quarter")
            ],
            f"{weight_array_expr(steps[:PAST_STEPS])} AS delivered",
            *[
                f"nvl({column}, array_repeat(0D, {len(steps)})) AS {column}"
                for column in ("due", "open")
            ],
            f"{weight_array_expr(steps[PAST_STEPS:])} AS outcome",
            f"{_known_steps_expr(cutoff, n_steps)} AS n_known",
        )
    )
    return materialised(series).withMetadata("outcome", {"n_steps": n_steps})


def build_series_by_cutoff(
    daily: DataFrame, purchase_orders: DataFrame, cutoffs: Sequence[date]
) -> dict[date, DataFrame]:
    """Build :func:`material_series` for each cutoff, zeroing the ``outcome`` of steps that have not ended by then.

    The data known at an origin does not depend on the cutoff, so cutoffs whose origins align share one DataFrame.
    """

    def get_alignment_key(day: date) -> tuple[int, int]:
        return (day.year * 12 + day.month) % ORIGIN_STEP_MONTHS, day.day

    def truncate_to_cutoff(cutoff: date, series: DataFrame) -> DataFrame:
        n_steps = count_future_steps(series)
        outcome = sql_array(
            f"if(n_known > {step}, outcome[{step}], 0)" for step in range(n_steps)
        )
        truncated = series.filter(F.col("origin") <= cutoff).withColumn(
            "n_known", F.expr(_known_steps_expr(cutoff, n_steps))
        )
        return truncated.withColumn("outcome", F.expr(outcome)).withMetadata(
            "outcome", {"n_steps": n_steps}
        )

    latest_cutoffs = {get_alignment_key(cutoff): cutoff for cutoff in sorted(cutoffs)}
    series_dfs = run_in_parallel(
        daily.sparkSession,
        lambda day: material_series(daily, purchase_orders, day),
        latest_cutoffs.values(),
    )
    series_by_key = dict(zip(latest_cutoffs, series_dfs))
    return {
        cutoff: truncate_to_cutoff(cutoff, series_by_key[get_alignment_key(cutoff)])
        for cutoff in cutoffs
    }


def count_future_steps(series: DataFrame) -> int:
    """Return the number of future steps in a DataFrame from :func:`material_series`."""
    return series.schema["outcome"].metadata["n_steps"]


def steps_to_cover(
    cutoff: date, last_day: date | None, purchase_orders: DataFrame | None = None
) -> int:
    """Return the number of steps needed to cover ``cutoff`` through ``last_day``.

    Steps beyond both the first year and the last order's due date are indistinguishable. If ``purchase_orders`` is
    given, the count is therefore capped there, and the last step is extrapolated over the remaining time.
    """
    n_steps = max(((last_day or cutoff) - cutoff).days, 0) // STEP_DAYS + 1
    if purchase_orders is None or n_steps <= PAST_STEPS:
        return n_steps
    (last_due,) = (
        purchase_orders.filter(F.col("delivery_date") <= last_day)
        .agg(F.max("delivery_date"))
        .first()
    )
    return min(
        n_steps, max(PAST_STEPS, steps_to_cover(cutoff, last_due) + _STEPS_AFTER_ORDER)
    )


def history_checksum(
    receivals: DataFrame, purchase_orders: DataFrame, max_weight: float
) -> str:
    """Return a checksum of the training data, used to detect stale saved models."""
    deliveries = receivals.select(
        *(name for name in DELIVERY_INPUT_COLUMNS if name in receivals.columns)
    )
    checksums = run_in_parallel(
        receivals.sparkSession, checksum, [deliveries, purchase_orders]
    )
    return "; ".join([*checksums, f"weights below {max_weight} kg"])


def prepare_training_data(
    examples: DataFrame,
    sort_columns: list[Column | str],
    rows_per_task: int,
    most_rows_per_task: int | None = None,
) -> tuple[DataFrame, int]:
    """Repartition, sort and checkpoint the examples, and return them with their row count.

    The partitioning is independent of input splits and core count. Once there are enough partitions for a sizeable
    cluster, they grow to ``most_rows_per_task`` rows before more are added.
    """
    examples = materialised(examples)
    n_examples = examples.count()
    min_partitions = n_examples // (most_rows_per_task or rows_per_task) + 1
    n_partitions = max(
        min(n_examples // rows_per_task + 1, _ENOUGH_TASKS), min_partitions
    )
    partitioned = examples.repartition(
        n_partitions, "origin", "rm_id"
    ).sortWithinPartitions(*sort_columns)
    return reliable_checkpoint(partitioned), n_examples


def period_shares(cutoff: date) -> Column:
    """Return the fraction of each step after ``cutoff`` that a mapping row's forecast period covers.

    The row must have a ``per_step`` array. The last step is extrapolated over all later dates, when no order is due,
    so its share can exceed one.
    """
    start = f"datediff(forecast_start_date, DATE '{cutoff}')"
    stop = f"datediff(forecast_end_date, DATE '{cutoff}') + 1"
    overlap_stop = f"if(step = size(per_step) - 1, {stop}, least({stop}, (step + 1) * {STEP_DAYS}))"
    share = f"greatest({overlap_stop} - greatest({start}, step * {STEP_DAYS}), 0) / {STEP_DAYS}"
    return F.expr(f"transform(per_step, (amount, step) -> {share})")


def sum_over_period(per_step: Column, shares: Column) -> Column:
    """Sum the ``per_step`` amounts, weighted by the ``shares`` from :func:`period_shares`."""
    return array_sum(F.zip_with(per_step, shares, lambda amount, share: amount * share))


def compute_amounts_per_id(
    mapping: DataFrame,
    per_material: DataFrame,
    cutoff: date,
    name: str = "predicted_weight",
) -> DataFrame:
    """Convert each material's ``per_step`` array to one amount per mapping id, in the column ``name``."""
    amount = F.zeroifnull(sum_over_period(F.col("per_step"), period_shares(cutoff)))
    return join_dimension(mapping, per_material, ["rm_id"]).select(
        "id", amount.alias(name)
    )


def step_increments(
    cumulative: str, n_steps: int, *, never_falling: bool = True
) -> Column:
    """Aggregate running totals, one row per ``horizon``, into an array of per-step increments."""
    comparison = "<=" if never_falling else "="
    totals = [
        f"max({cumulative}) FILTER (WHERE horizon {comparison} {h})"
        for h in range(1, n_steps + 1)
    ]
    return F.expr(
        sql_array(
            f"{current} - {previous}"
            for previous, current in zip(["0", *totals], totals)
        )
    )


def _known_steps_expr(cutoff: date, n_steps: int) -> str:
    return f"int(least(datediff(DATE '{cutoff}', origin) DIV {STEP_DAYS}, {n_steps}))"


def _aggregate_delivery_history(
    daily: DataFrame, origins: Origins, steps: range
) -> DataFrame:
    start_offsets = {step: step * STEP_DAYS - _DAYS_BACK for step in steps}
    return sum_weights_by_window(
        daily,
        origins,
        {
            f"weight_{step}": range(start, start + STEP_DAYS)
            for step, start in start_offsets.items()
        },
        F.expr(f"count_if(offset BETWEEN {-_DAYS_BACK} AND -1) AS n_days_year"),
        F.expr(f"count_if(offset BETWEEN {-3 * STEP_DAYS} AND -1) AS n_days_quarter"),
    )


def _aggregate_order_book(
    purchase_orders: DataFrame, origins: Origins, steps: range, wanted: DataFrame | None
) -> DataFrame:
    """Sum the due and open quantities per origin, material and step.

    Order lines are pre-aggregated by due date, which has bounded cardinality, and are only exploded to their
    origins after the last shuffle.
    """
    spans = (
        get_line_spans(
            purchase_orders, origins, _DAYS_BACK, len(steps) * STEP_DAYS - _DAYS_BACK
        )
        .filter(f"rm_id IS NOT NULL AND quantity > 0 AND {NOT_CANCELLED}")
        .groupBy("rm_id", "delivery_date", "first", "stop")
        .agg(
            F.sum("quantity").alias("due"),
            F.expr("sum(if(status = 'open', quantity, 0)) AS open"),
        )
    )
    if wanted is not None:
        placeholders = wanted.selectExpr(
            "rm_id", f"{len(origins.days) - 1} AS first", f"{len(origins.days)} AS stop"
        )
        spans = spans.unionByName(placeholders.distinct(), allowMissingColumns=True)
    return (
        spans.repartition(get_parallelism(spans.sparkSession), "rm_id")
        .withColumn("origin", F.explode(origins.between("first", "stop")))
        .withColumn(
            "step",
            F.expr(f"(datediff(delivery_date, origin) + {_DAYS_BACK}) DIV {STEP_DAYS}"),
        )
        .groupBy("origin", "rm_id")
        .agg(
            *[
                pivot_sums("step", steps, column).alias(column)
                for column in ("due", "open")
            ]
        )
    )
