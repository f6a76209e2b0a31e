"""Tests for column expressions. The malformed timestamps, numbers and CSV lines are synthetic."""

import csv
import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from haulcast import InputError
from haulcast.functions import text, times
from haulcast.functions.loss import pinball_loss
from haulcast.session import create_small_dataframe
from tests.support import INF, collect_sorted_rows


def apply(spark, column_fn, values, sql_type="string"):
    """Evaluate a column function on each value, exercising code generation rather than constant folding."""
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"n int, value {sql_type}"
    ).checkpoint()
    return [
        result for _, result in collect_sorted_rows(df.select("n", column_fn("value")))
    ]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, list(cases)))) == cases


def test_timestamps_are_converted_to_utc(spark):
    cases = {
        "2014-01-01 00:30:00 +01:00": datetime(2013, 12, 31, 23, 30),
        "2014-01-01T00:30:00-00:45": datetime(2014, 1, 1, 1, 15),
        "2014-01-01 00:00:00.031250 +23:59": datetime(2013, 12, 31, 0, 1, 0, 31250),
        "2011-12-30 12:00:00": datetime(2011, 12, 30, 12),
        "2012-02-29T01:02:03.5 Z": datetime(2012, 2, 29, 1, 2, 3, 500000),
        "2014-05-31": datetime(2014, 5, 31),
    }
    malformed = [
        "2013-02-29",
        "2014-01-01 23:59:60",
        "2014-01-01 10:00",
        "0000-01-01",
        "2014",
        "now",
        "",
        None,
    ]
    assert_cases(spark, times.parse_utc, cases | dict.fromkeys(malformed))


def test_parse_utc_matches_reference_on_mutated_timestamps(spark):
    pattern = re.compile(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?( ?(Z|[+-]\d\d:[0-5]\d))?)?",
        re.ASCII,
    )

    def reference_parse(value):
        try:
            return (
                times.as_utc_datetime(value[:11] + value[11:].replace(" ", ""))
                if pattern.fullmatch(value)
                else None
            )
        except ValueError:
            return None

    mutated = {
        value[:pos] + replacement + value[pos + n_removed :]
        for value in (
            "2014-03-01 10:20:30 +01:00",
            "2014-03-01T10:20:30",
            "2014-03-01 10:20:30.5Z",
            "2014-03-01",
        )
        for pos in range(len(value) + 1)
        for n_removed in (0, 1, 2)
        for replacement in ("", *"09 -+:.TZxé\n", "1 ", " 1", "1.", "1Z")
    }
    assert_cases(
        spark, times.parse_utc, {value: reference_parse(value) for value in mutated}
    )


def test_custom_formats_and_instants_are_converted_to_utc(spark):
    noon = datetime(2011, 12, 30, 12)
    naive = apply(
        spark,
        lambda value: times.parse_utc_with_format(value, "dd.MM.yyyy HH"),
        ["30.12.2011 12", "x"],
    )
    zoned = apply(
        spark,
        lambda value: times.parse_utc_with_format(value, "yyyyMMdd HHXX"),
        ["20111230 14+0200"],
    )
    instants = apply(
        spark,
        times.instant_to_utc,
        [noon.replace(microsecond=7, tzinfo=timezone.utc)],
        "timestamp",
    )
    assert naive + zoned + instants == [
        noon,
        None,
        noon,
        noon + timedelta(microseconds=7),
    ]


@pytest.mark.parametrize(
    ("layout", "readable", "malformed"),
    [
        (
            "dd.MM.yyyy HH:mm:ss",
            ["04.03.2014 23:30:05"],
            [
                "04.03.+12014 23:30:05",
                "04.03.0000 23:30:05",
                "4.03.2014 23:30:05",
                "29.02.2014 23:30:05",
            ]
            + [
                "04.03.2014 24:00:00",
                "04.03.2014 23:30:05 ",
                "04.03.2014 23:30:05\n",
                "04x03x2014 23:30:05",
            ],
        ),
        (
            "MM/dd/yyyy hh:mm:ss a XXX",
            [
                "03/04/2014 06:30:05 PM -05:00",
                "03/04/2014 11:30:05 PM Z",
                "03/05/2014 12:30:05 AM +01:00",
            ],
            [
                "03/04/2014 06:30:05 pm -05:00",
                "03/04/2014 18:30:05 PM -05:00",
                "03/04/2014 00:30:05 AM -05:00",
            ]
            + [
                "03/04/2014 06:30:05 PM -0500",
                "03/04/2014 11:30:05 PM z",
                "03/04/2014 06:30:05 PM",
            ],
        ),
        (
            "dd MMM yyyy HH:mm:ss Z",
            ["05 Mar 2014 00:30:05 +0100"],
            [
                "05 MAR 2014 00:30:05 +0100",
                "05 March 2014 00:30:05 +0100",
                "05 Mär 2014 00:30:05 +0100",
            ]
            + [
                "05 Mar -2014 00:30:05 +0100",
                "05 Mar 2014 00:30:05 +01:00",
                "05 Mar 2014 00:30:05 +0160",
            ],
        ),
        (
            "d MMMM yyyy 'at' H'h'mm''ss[ XXX]",
            ["4 March 2014 at 23h30'05", "5 March 2014 at 0h30'05 +01:00"],
            [
                "4 March 2014 AT 23h30'05",
                "4 march 2014 at 23h30'05",
                "004 March 2014 at 23h30'05",
            ],
        ),
    ],
)
def test_timestamp_format_requires_exact_match(spark, layout, readable, malformed):
    cases = dict.fromkeys(readable, datetime(2014, 3, 4, 23, 30, 5)) | dict.fromkeys(
        [*malformed, "", None]
    )
    assert_cases(spark, lambda value: times.parse_utc_with_format(value, layout), cases)


def test_rejects_timestamp_format_with_unsupported_field(spark):
    with pytest.raises(InputError, match="YYYY"):
        times.parse_utc_with_format("value", "dd.MM.YYYY")


def test_formats_day_and_series_labels(spark):
    assert apply(
        spark, times.day_label, [date(2014, 1, 5), date(2011, 12, 30)], "date"
    ) == ["Jan 05", "Dec 30"]
    assert apply(spark, text.series_label, [7], "bigint") == ["RM ID 7"]


def test_parses_numbers(spark):
    valid = {
        " -1.5e3 ": -1500.0,
        ".5": 0.5,
        "5.": 5.0,
        "+INF": INF,
        " -infinity": -INF,
        "1e999": INF,
    }
    invalid = [
        "12 kg",
        "12,5",
        "1f",
        "1d",
        "0x1p3",
        "NAN",
        ".",
        "1e",
        "\t1",
        "1\n",
        "１",
    ]
    assert_cases(spark, text.parse_number, valid | dict.fromkeys(invalid))


def test_integer_parsing_preserves_64_bit_precision(spark):
    valid = {
        "365.0": 365,
        " +3.65e2 ": 365,
        "36500e-2": 365,
        "-0.0": 0,
        ".0": 0,
        "007": 7,
        "1e18": 10**18,
    }
    extremes = {
        f"{2**63 - 1}.0": 2**63 - 1,
        str(-(2**63)): -(2**63),
        "9.007199254740993e15": 2**53 + 1,
    }
    invalid = [
        "365.5",
        "0.5",
        f"1.{'0' * 40}1",
        "1e-30",
        "1e-999999999",
        "1e999999999",
        str(2**63),
        "inf",
        "1 2",
    ]
    assert_cases(
        spark, text.parse_whole_number, valid | extremes | dict.fromkeys(invalid)
    )


def test_parses_booleans_and_null_tokens(spark):
    assert_cases(
        spark,
        text.parse_boolean,
        {"TRUE": True, "false": False, "yes": None, "1": None, " true": None},
    )
    assert_cases(
        spark,
        text.missing_to_null,
        {"": None, "NA": None, "#N/A N/A": None, "na": "na", " NA": " NA"},
    )


def test_field_values_match_python_csv_reader(spark):
    rng = random.Random(0)
    fields = ["a", " ", "\\", '"x,y"', '"say ""hi"""', '""', "é"]
    lines = [
        ",".join(rng.choices([*fields, ""], k=3))
        + ","
        + rng.choice([*fields, '"cut, off'])
        for _ in range(300)
    ]
    lines.append('1,2,3,"' + 'long, ""quoted"" note ' * 4000 + '"')

    def parse_first_fields(line):
        return F.slice(text.field_values(line), 1, 4)

    assert apply(spark, parse_first_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_overprediction_costs_four_times_as_much_as_underprediction(spark):
    losses = apply(
        spark,
        lambda value: pinball_loss(F.lit(100), value),
        [90.0, 100.0, 110.0],
        "double",
    )
    assert losses == pytest.approx([2, 0, 8])
    with pytest.raises(ValueError, match="between 0 and 1"):
        pinball_loss("a", "b", q=1.5)
