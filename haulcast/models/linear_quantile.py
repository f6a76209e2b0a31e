"""Linear regression for a low quantile of a material's delivered weight over the next 150 days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import daily_totals
from haulcast.forecasting.features import HORIZON_DAYS, sum_weights_by_window
from haulcast.functions.loss import SCORE_QUANTILE, pinball_loss
from haulcast.functions.numbers import is_finite
from haulcast.operators.origins import Origins
from haulcast.operators.quantile_regression import QuantileFit, fit_quantile
from haulcast.session import reliable_checkpoint, create_small_dataframe

# Maps each coefficient to the window its feature sums weight over, as day offsets from the origin.
_INPUTS = {
    "coef_90d": range(-90, 0),
    "coef_365d": range(-365, 0),
    "coef_prior": range(-365, HORIZON_DAYS - 365),
}
_SCHEMA = ", ".join(
    [
        "n_examples bigint",
        *(f"{name} double" for name in ("intercept", *_INPUTS, "mean_loss")),
    ]
)


def fit_linear_model(
    receivals: DataFrame, origins: Origins, q: float = SCORE_QUANTILE
) -> DataFrame:
    """Return one row with the fitted coefficients and mean loss over all origins and materials, or no rows without examples.

    Examples with an infinite weight have no finite loss for any coefficients. They are excluded from
    fitting but included in the mean loss.
    """
    examples = reliable_checkpoint(
        sum_weights_by_window(
            daily_totals(receivals), origins, {**_INPUTS, "label": range(HORIZON_DAYS)}
        ).select(
            "label",
            F.expr(f"array(1D, {', '.join(_INPUTS)}) AS features"),
            is_finite(F.expr(" + ".join(["label", *_INPUTS]))).alias("is_finite"),
        )
    )
    baseline_loss_expr = F.avg(
        F.when(F.col("is_finite"), pinball_loss("label", F.lit(0.0), q))
    )
    n_examples, n_finite, baseline_loss = examples.agg(
        F.count("*"), F.count_if("is_finite"), baseline_loss_expr
    ).first()
    if not n_examples:
        return create_small_dataframe(receivals.sparkSession, [], _SCHEMA)

    fit = fit_quantile(
        examples.filter("is_finite"),
        q,
        QuantileFit(np.zeros(1 + len(_INPUTS)), baseline_loss or 0.0),
    )
    mean_loss = fit.mean_loss
    if n_finite < n_examples:
        predicted = sum(
            F.col("features")[i] * float(coefficient)
            for i, coefficient in enumerate(fit.coefficients)
        )
        (mean_loss,) = examples.agg(F.avg(pinball_loss("label", predicted, q))).first()
    return create_small_dataframe(
        receivals.sparkSession, [(n_examples, *fit.coefficients, mean_loss)], _SCHEMA
    )
