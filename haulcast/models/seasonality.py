"""Estimate calendar-month factors shared by all materials, and cluster materials by seasonal profile."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.deliveries.arrivals import filter_inbound_deliveries
from haulcast.deliveries.profiles import seasonality_profiles
from haulcast.errors import ConvergenceError
from haulcast.functions.arrays import array_sum, sql_array, pivot_sums
from haulcast.session import (
    reliable_checkpoint,
    run_in_parallel,
    materialised,
    create_small_dataframe,
)

N_CLUSTERS = 4
_N_STARTS = 3
_MONTHS = range(12)
_TOLERANCE = 1e-9
_MAX_STEPS = 500


def compute_seasonal_factors(receivals: DataFrame) -> DataFrame:
    """Fit monthly weight as a ``level`` per material times a ``factor`` per calendar month, with factors averaging 1.

    Each material is included from its first active month through its last, so starting or stopping is not
    mistaken for seasonality. Fitted and observed totals match for every material and every calendar month.

    Materials with the same starting calendar month and span length are aggregated. The size of the system
    solved for the twelve factors is therefore bounded by the calendar, regardless of the number of materials.
    """
    materials = materialised(_compute_material_spans(receivals))
    monthly_sums = F.expr(sql_array(f"sum(observed[{month}])" for month in _MONTHS))
    spans = materials.groupBy("cells").agg(F.count("*"), monthly_sums).collect()

    factors, n_cells = np.zeros(12), np.zeros(12, dtype=int)
    if spans:
        span_cells, n_materials, span_weights = (
            np.array(column) for column in zip(*sorted(spans))
        )
        n_cells = n_materials @ span_cells
        has_weight = span_weights.sum(axis=0) > 0
        factors[has_weight] = _solve_seasonal_factors(
            span_cells[:, has_weight], span_weights[:, has_weight]
        )
        factors /= factors[n_cells > 0].mean()

    exposure = " + ".join(
        f"cells[{month}] * {float(factors[month])!r}D" for month in _MONTHS
    )
    levels_df = materials.selectExpr(
        "'level' AS term",
        "rm_id",
        "int(NULL) AS month_no",
        "bigint(last - first + 1) AS n_cells",
        f"weight / ({exposure}) AS estimate",
    )
    factor_rows = [
        ("factor", month + 1, n_cells[month], factors[month])
        for month in _MONTHS
        if n_cells[month]
    ]
    factors_df = create_small_dataframe(
        receivals.sparkSession,
        factor_rows,
        "term string, month_no int, n_cells bigint, estimate double",
    )
    return levels_df.unionByName(factors_df, allowMissingColumns=True)


def cluster_seasons(
    receivals: DataFrame, k: int = N_CLUSTERS, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster materials by k-means on their monthly shares, and return the cluster members and centroids.

    Each member has its ``cluster_no`` and ``squared_distance`` from the centroid, the mean of the cluster's shares.
    """
    profiles = reliable_checkpoint(
        seasonality_profiles(receivals)
        .select("rm_id", "month_shares")
        .sortWithinPartitions("rm_id")
    )
    # Spark's k-means fails unless it can place at least two centroids.
    if (
        k == 1
        or not profiles.selectExpr("min(month_shares) < max(month_shares)").first()[0]
    ):
        assignments = profiles.withColumn("cluster_no", F.lit(0))
    else:
        assignments = _fit_best_kmeans(
            profiles.withColumn("features", array_to_vector("month_shares")), k, seed
        )
    mean_shares = F.expr(sql_array(f"avg(month_shares[{month}])" for month in _MONTHS))
    centroids = materialised(
        assignments.groupBy("cluster_no").agg(
            F.count("*").alias("n_materials"), mean_shares.alias("centre")
        )
    )
    squared_distance = array_sum(
        F.zip_with("month_shares", "centre", lambda x, y: (x - y) ** 2)
    )
    members = assignments.join(centroids, "cluster_no").select(
        "rm_id", "cluster_no", squared_distance.alias("squared_distance")
    )
    return members, centroids


def _compute_material_spans(receivals: DataFrame) -> DataFrame:
    """Return each material's first and last month, total weight, and count (``cells``) and ``observed`` weight per calendar month."""
    month_counts_sql = sql_array(
        f"(last - {month} + 12) DIV 12 - (first - {month} + 11) DIV 12"
        for month in _MONTHS
    )
    return (
        filter_inbound_deliveries(receivals)
        .selectExpr(
            "rm_id",
            "net_weight",
            "year(arrival_day) * 12 + month(arrival_day) - 1 AS month",
        )
        .groupBy("rm_id")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.sum("net_weight").alias("weight"),
            pivot_sums("month % 12", _MONTHS, "net_weight").alias("observed"),
        )
        .withColumn("cells", F.expr(month_counts_sql))
    )


def _fit_best_kmeans(features_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``cluster_no`` from the best of several k-means restarts, since a single run can end in a poor local optimum."""

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + restart, maxIter=50, tol=5e-3, predictionCol="cluster_no"
        ).fit(features_df)

    models = run_in_parallel(features_df.sparkSession, fit, range(_N_STARTS))
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def _solve_seasonal_factors(cells: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Solve for factors that reproduce the observed monthly totals when each span's weight is allocated to its cells.

    Iterative proportional fitting always makes progress, but converges slowly when spans barely overlap. Each iteration
    is therefore followed by a damped Newton step on the log-factors, which is accepted unless the deviance increases.
    """
    span_totals = observed.sum(axis=1) / observed.sum()
    month_totals = observed.sum(axis=0) / observed.sum()

    def compute_shares(factors: np.ndarray) -> np.ndarray:
        return cells * factors / (cells @ factors)[:, None]

    def compute_deviance(factors: np.ndarray) -> float:
        return span_totals @ np.log(cells @ factors) - month_totals @ np.log(factors)

    factors = np.ones(cells.shape[1])
    for _ in range(_MAX_STEPS):
        factors = factors * month_totals / (span_totals @ compute_shares(factors))
        shares = compute_shares(factors)
        fitted_totals = span_totals @ shares
        relative_errors = month_totals / fitted_totals - 1
        if np.abs(relative_errors).max() < _TOLERANCE:
            return factors
        jacobian = (
            np.eye(len(factors))
            - (shares.T * span_totals) @ shares / fitted_totals[:, None]
        )
        step = np.linalg.solve(
            jacobian + _TOLERANCE * np.eye(len(factors)), relative_errors
        )
        step /= max(1.0, np.ptp(step))
        if (
            compute_deviance(factors * np.exp(step))
            <= compute_deviance(factors) + 1e-13
        ):
            factors = factors * np.exp(step)
    raise ConvergenceError(
        f"The seasonal factors still miss a month's total by a relative {np.abs(relative_errors).max():.1e}."
    )
