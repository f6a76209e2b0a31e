"""The pinball (quantile) loss used to score forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulcast.functions.numbers import as_column

# Over-prediction costs 0.8 per kilogram and under-prediction 0.2, because a material shortage stops production.
SCORE_QUANTILE = 0.2


def check_quantile(q: float) -> None:
    """Reject quantiles outside [0, 1], for which the loss could be negative."""
    if not 0 <= q <= 1:
        raise ValueError(f"The quantile must lie between 0 and 1, not {q}.")


def residual(actual: Column | str, predicted: Column | str) -> Column:
    """Return actual minus predicted, as a double."""
    return as_column(actual).cast("double") - as_column(predicted).cast("double")


def pinball_loss(
    actual: Column | str, predicted: Column | str, q: float = SCORE_QUANTILE
) -> Column:
    """Return the pinball loss: ``q`` per unit of under-prediction and ``1 - q`` per unit of over-prediction."""
    check_quantile(q)
    error = residual(actual, predicted)
    return error * F.when(error < 0, q - 1.0).otherwise(float(q))
