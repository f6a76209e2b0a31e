"""Tests for feature rank correlation and drift against pandas and a brute-force Kolmogorov-Smirnov statistic."""

import random
from datetime import date

import numpy as np
import pandas as pd

from haulcast.forecasting.screening import screen_features
from haulcast.session import create_small_dataframe
from tests.support import INF, NAN, assert_same_rows, collect_sorted_rows

SCHEMA = "origin date, x double, target_weight double"
YEARS = [date(year, 3, 1) for year in range(2012, 2016)]


def test_screening_handles_ties_and_missing_values_in_large_groups(spark, tiny_tasks):
    rng = random.Random(0)
    values = [0.0, -0.0, 0.0004, -1.5, None, NAN, INF, *map(float, range(40))]
    rows = [
        (origin, x := rng.choice(values), rng.choice([x, *values]))
        for origin in YEARS[:2]
        for _ in range(300)
    ]
    pandas_df = (
        pd.DataFrame(rows, columns=["origin", "x", "y"]).replace(INF, NAN).round(3)
    )
    previous, current = (
        pandas_df[pandas_df["origin"] == origin].dropna(subset="x")
        for origin in YEARS[:2]
    )
    drift = max(
        abs(np.mean(current["x"] <= x) - np.mean(previous["x"] <= x))
        for x in pandas_df["x"].dropna()
    )
    expected = [
        (
            origin,
            "x",
            len(group),
            group[["x", "y"]].corr("spearman").iloc[0, 1],
            distance,
        )
        for origin, group, distance in zip(YEARS, (previous, current), (None, drift))
    ]
    assert_same_rows(
        collect_sorted_rows(
            screen_features(create_small_dataframe(spark, rows, SCHEMA), ["x"])
        ),
        expected,
    )


def test_undefined_statistics_are_null(spark):
    groups = [
        [(1.0, 9.0), (2.0, 8.0)],
        [(3.0, 1.0), (3.0, 2.0)],
        [(None, 1.0)],
        [(1.0, 1.0), (2.0, None)],
    ]
    rows = [(origin, *row) for origin, group in zip(YEARS, groups) for row in group]
    screened = collect_sorted_rows(
        screen_features(create_small_dataframe(spark, rows, SCHEMA), ["x"])
    )
    assert [row[2:] for row in screened] == [
        (2, -1, None),
        (2, None, 1),
        (0, None, None),
        (2, None, None),
    ]
