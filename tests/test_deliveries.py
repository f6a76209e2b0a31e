"""Tests for delivery jobs against hand-computed results, and for approximate jobs against their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulcast import InputError, top_cumulative_weight
from haulcast.deliveries import cumulative
from haulcast.plans import deliveries
from haulcast.session import create_small_dataframe
from tests.support import INF, frame, run_query, collect_sorted_rows, write_files

# Synthetic test data, including the malformed last row.
RECEIVALS_CSV = """row_no,rm_id,date_arrival,net_weight,note
1,1,2014-01-01 00:30:00 +01:00,999,out: still 2013 in UTC
2,1,2014-01-01 01:00:00 +01:00,100,in: exactly the lower bound
3,1,2014-02-01 12:00:00 +01:00,50,tied time
4,1,2014-02-01 12:00:00 +01:00,25,tied time
5,1,2014-03-01 12:00:00 +01:00,,missing weight
6,1,2014-05-31 01:00:00 +02:00,5,in: still May 30 in UTC
7,1,2014-05-31 02:00:00 +02:00,999,out: exactly the upper bound
8,2,2014-04-02 12:00:00 +02:00,-20,negative weight is allowed
9,2,2014-04-01 12:00:00 +02:00,120,earlier than the row above
10,3.0,2014-01-10 12:00:00 +01:00,90,key written as a float
11,4,2013-12-31 23:00:00 -05:00,80,in: already 2014 in UTC
12,6,2014-01-10 12:00:00 +01:00,70,loses the tie for fifth
13,5,2014-01-11 12:00:00 +01:00,70,wins the tie for fifth
14,,2014-01-12 12:00:00 +01:00,5000,null key is never ranked
15,7,2014-01-13 12:00:00 +01:00,NA,all-missing group
16,7,2014-01-14 12:00:00 +01:00,NaN,must not rank first
17,3,,999,out: null time
18,3,see paper ticket,999,out: malformed time
"""


@pytest.fixture
def receivals_csv(tmp_path):
    return (
        write_files(tmp_path / "data", {"receivals.csv": RECEIVALS_CSV})
        + "/receivals.csv"
    )


def test_builds_chart_data_from_csv(spark, receivals_csv, tmp_path):
    deliveries.top_materials_cumulative_weight(spark, receivals_csv, str(tmp_path))
    chart_data = pq.read_table(tmp_path / "top_cumulative_weight").to_pydict()
    assert chart_data["row_no"] == [2, 3, 4, 5, 6, 9, 8, 10, 11, 13]
    assert chart_data["cumsum_weight"] == [
        100,
        150,
        175,
        None,
        180,
        120,
        100,
        90,
        80,
        70,
    ]
    assert (chart_data["series_label"][4], chart_data["date_label"][4]) == (
        "RM ID 1",
        "May 30",
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "malformed_times")) == [
        (18, "see paper ticket")
    ]


def test_strict_mode_fails_before_writing_the_chart(spark, receivals_csv, tmp_path):
    with pytest.raises(InputError, match="'see paper ticket' in row 18"):
        deliveries.top_materials_cumulative_weight(
            spark, receivals_csv, str(tmp_path), strict=True
        )
    assert not (tmp_path / "top_cumulative_weight").exists()


def test_top_materials_returns_all_for_large_k_and_none_for_empty_range(
    spark, receivals_csv
):
    ranked = collect_sorted_rows(
        deliveries.top_materials(spark, receivals_csv, k=99),
        "weight_rank",
        "rm_id",
        "total_weight",
    )
    assert ranked == [
        (1, 1, 180),
        (2, 2, 100),
        (3, 3, 90),
        (4, 4, 80),
        (5, 5, 70),
        (6, 6, 70),
        (7, 7, 0),
    ]
    assert deliveries.top_materials(
        spark, receivals_csv, start="2014-02-01", end=date(2014, 2, 1)
    ).isEmpty()


def test_totals_of_adjacent_ranges_are_additive(spark, receivals_csv):
    def get_total_weight(start, end):
        totals = deliveries.material_totals_in_period(
            spark, receivals_csv, start=start, end=end
        )
        return totals.agg(F.sum("total_weight")).first()[0]

    boundary = "2014-02-01T12:00:00+01:00"
    assert (
        get_total_weight("2014-01-01", boundary),
        get_total_weight(boundary, "2014-05-31"),
    ) == (410, 180)


def test_supports_timestamp_columns_string_keys_and_custom_tiebreak(spark):
    noon = datetime(2014, 1, 1, 12)
    rows = [("b", "tin", noon, 1), ("a", "tin", noon, 2), ("c", "lead", noon, 1)]
    receivals = create_small_dataframe(
        spark,
        rows,
        "gate string, rm_id string, date_arrival timestamp_ntz, net_weight int",
    )
    chart = top_cumulative_weight(receivals, k=1, tiebreak=["gate"])
    assert collect_sorted_rows(chart, "gate", "series_label", "cumsum_weight") == [
        ("a", "RM ID tin", 2),
        ("b", "RM ID tin", 3),
    ]


def test_downsampled_curves_are_within_tolerance(spark, folder):
    sampled_points = {
        (rm_id, time): total
        for rm_id, time, total in collect_sorted_rows(
            deliveries.thin_cumulative_curves(spark, folder)
        )
    }
    curves = run_query(
        folder,
        """SELECT rm_id, sum(travelled), list(arrival_utc ORDER BY arrival_utc), list(kg ORDER BY arrival_utc)
           FROM (SELECT rm_id, arrival_utc, sum(kg) AS kg, sum(abs(kg)) AS travelled FROM deliveries GROUP BY ALL)
           GROUP BY rm_id""",
    )
    for rm_id, total_abs_weight, times, weights in curves:
        assert {(rm_id, times[0]), (rm_id, times[-1])} <= sampled_points.keys()
        assert sum(key == rm_id for key, _ in sampled_points) <= 200
        total = sampled_total = 0.0
        for time, weight in zip(times, weights):
            total += weight
            if (rm_id, time) in sampled_points:
                sampled_total = sampled_points.pop((rm_id, time))
                assert sampled_total == pytest.approx(total, nan_ok=True)
            assert (
                total_abs_weight == INF
                or abs(total - sampled_total) <= 0.01 * total_abs_weight
            )
    assert not sampled_points


def test_downsampling_flat_curve_keeps_only_endpoints(spark):
    days = [date(2014, 1, 1) + timedelta(days=n) for n in range(300)]
    receivals = frame(
        spark, "receivals", [{"rm_id": 1, "date_arrival": str(day)} for day in days]
    )
    assert [
        time.date()
        for (time,) in collect_sorted_rows(
            cumulative.downsample_curves(receivals), "arrival_utc"
        )
    ] == days[::299]


def test_approx_quantiles_are_within_rank_error(spark, folder):
    sql = """SELECT rm_id, list(net_weight ORDER BY net_weight) FROM receivals
             WHERE rm_id IS NOT NULL AND isfinite(net_weight) GROUP BY ROLLUP (rm_id)"""
    weights_by_material = dict(run_query(folder, sql))
    for rm_id, n, *estimates in collect_sorted_rows(
        deliveries.approx_weight_quantiles(spark, folder)
    ):
        weights = weights_by_material.pop(rm_id)
        assert n == len(weights)
        for q, estimate in zip((0.2, 0.5, 0.8, 0.99), estimates, strict=True):
            assert estimate in weights
            assert bisect_left(weights, estimate) <= (q + 0.005) * n + 1
            assert bisect_right(weights, estimate) >= (q - 0.005) * n - 1
    assert not weights_by_material


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = run_query(
        folder,
        """SELECT kind,
                  if(kind = 'all', NULL, date_trunc(if(kind = 'year', 'year', 'month'), arrival_day)::DATE) AS start,
                  count(*), count(DISTINCT rm_id), count(DISTINCT supplier_id), count(DISTINCT purchase_order_id)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS kind FROM timed WHERE arrival_day IS NOT NULL)
           GROUP BY kind, start ORDER BY kind, start""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(deliveries.approx_distinct_activity(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
