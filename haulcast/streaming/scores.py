"""Provisional scores for submissions whose predictions are still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.evaluation.alignment import get_valid_targets
from haulcast.functions.loss import pinball_loss
from haulcast.functions.numbers import is_valid_weight
from haulcast.session import materialised
from haulcast.sources.stored_table import StoredTable
from haulcast.streaming.runner import StreamRun

_PREDICTION_KEY = ["block", "submission_name", "id"]
_BLOCK_KEY = ["block", "submission_name"]
_IDS_PER_BLOCK_BITS = 10
_BLOCKS_PER_SHARD_BITS = 12
_SUM_COLUMNS = ("n_rows", "n_listed", "n_scored", "loss")


def track_scores(
    submissions: DataFrame, solution: DataFrame, run: StreamRun
) -> DataFrame:
    """Maintain each submission's progress and running loss as partial sums per block of contiguous ids.

    Each batch looks up only its own ids in the stored predictions and updates the sums. A duplicate row for an id
    retracts the first, however late it arrives. That block's loss is then recomputed, since subtracting a very large
    loss would erase the small ones through floating-point cancellation.
    """
    actuals = materialised(get_valid_targets(solution))
    n_targets = actuals.count()
    shard = F.shiftright("block", _BLOCKS_PER_SHARD_BITS)
    predictions_table, sums_table = (
        StoredTable(run.spark, f"{run.folder}/{name}", shard)
        for name in ("votes", "scores")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the sums first, so they are always computed against predictions stored before this batch.
        if predictions_table.is_new(batch_id):
            changes = materialised(
                _flag_previously_seen_ids(
                    _aggregate_predictions(batch_df, actuals), predictions_table
                )
            )
            batch_losses = changes.filter("is_target").select(*_PREDICTION_KEY, "loss")
            sums_table.upsert(
                _compute_block_sums(
                    changes, batch_losses, predictions_table, sums_table
                ),
                _BLOCK_KEY,
                batch_id,
            )
            predictions_table.upsert(batch_losses, _PREDICTION_KEY, batch_id)

    run.for_each_batch(submissions, process_batch)
    return (
        sums_table.read()
        .groupBy("submission_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_scored) AS n_scored"),
            F.expr(f"{n_targets} - sum(n_listed) AS n_pending"),
            F.expr("try_divide(sum(loss), sum(n_scored)) AS provisional_score"),
            F.expr(f"{n_targets} > 0 AND sum(n_scored) = {n_targets} AS complete"),
        )
    )


def _aggregate_predictions(batch_df: DataFrame, actuals: DataFrame) -> DataFrame:
    is_scorable = F.expr("n_rows = 1") & is_valid_weight("predicted_weight")
    return (
        batch_df.groupBy("submission_name", "id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("max(predicted_weight) AS predicted_weight"),
        )
        .join(actuals, "id", "left")
        .select(
            F.shiftright(F.zeroifnull("id"), _IDS_PER_BLOCK_BITS).alias("block"),
            *("submission_name", "id", "n_rows"),
            F.isnotnull("weight").alias("is_target"),
            F.when(is_scorable, pinball_loss("weight", "predicted_weight")).alias(
                "loss"
            ),
        )
    )


def _flag_previously_seen_ids(
    batch_df: DataFrame, predictions_table: StoredTable
) -> DataFrame:
    """Flag ids seen in an earlier batch and set their loss to null. ``withdraws`` marks a stored loss to retract."""
    existing_df = predictions_table.matching(
        batch_df.select(*_PREDICTION_KEY),
        batch_df.select(*_PREDICTION_KEY, "loss").schema,
    )
    seen_ids = existing_df.selectExpr(
        *_PREDICTION_KEY, "true AS is_repeat", "loss IS NOT NULL AS withdraws"
    )
    return (
        batch_df.join(seen_ids, _PREDICTION_KEY, "left")
        .fillna(False)
        .withColumn("loss", F.expr("if(is_repeat, NULL, loss)"))
    )


def _compute_block_sums(
    changes: DataFrame,
    batch_losses: DataFrame,
    predictions_table: StoredTable,
    sums_table: StoredTable,
) -> DataFrame:
    """Compute the updated sums for the blocks affected by a batch."""
    deltas = changes.selectExpr(
        *_BLOCK_KEY,
        "n_rows",
        "bigint(is_target AND NOT is_repeat) AS n_listed",
        "bigint(loss IS NOT NULL) - bigint(withdraws) AS n_scored",
        "loss",
    )
    invalidated_blocks = changes.filter("withdraws").select(*_BLOCK_KEY).distinct()
    previous_sums = (
        sums_table.matching(changes.select(*_BLOCK_KEY), deltas.schema)
        .join(
            invalidated_blocks.withColumn("is_spoiled", F.lit(True)), _BLOCK_KEY, "left"
        )
        .withColumn("loss", F.expr("if(is_spoiled, NULL, loss)"))
    )
    unchanged_losses = predictions_table.matching(
        invalidated_blocks, batch_losses.schema
    ).join(batch_losses, _PREDICTION_KEY, "anti")
    combined_df = deltas.unionByName(
        previous_sums, allowMissingColumns=True
    ).unionByName(unchanged_losses, allowMissingColumns=True)
    return combined_df.groupBy(*_BLOCK_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
