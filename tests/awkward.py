"""Synthetic test dataset covering ties, skewed keys, boundary values and malformed input."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import INF, NAN, write_folder

_HOT_MATERIAL = 7
_MATERIAL_IDS = [_HOT_MATERIAL] * 6 + [-3, 0, 1, 2, 3, 4, 5, 6, 8, 9, 2**63 - 1, None]
_ORDER_IDS = [100] * 10 + [*range(101, 120), 2**40, -5, None]
_IDS = [*range(1, 41), -(2**63), 2**53 + 1]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "NA",
    "soon",
    "2014-02-30",
    "2014-01-01 24:00:00",
    "2014-01-01 10:00",
    "2014-1-1",
    " 2014-01-01",
    "2014-01-01 10:00:00.1234567",
    "2014-01-01 10:00:00 +0100",
    "2014-01-01\n",
    "0000-00-00 00:00:00",
    "2014-01-01Z",
]
_BOUNDARY_DATES = [
    datetime(2014, 1, 1),
    datetime(2014, 5, 31),
    datetime(2012, 2, 29),
    datetime(2015, 1, 1),
]
_NOTES = [
    None,
    None,
    "",
    " ",
    "NA",
    ' padded, "quoted" ',
    '"',
    '""',
    '\\"',
    "back\\slash\\",
    "#snø \U0001f69a",
    "\ufeff\t",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\r",
    "\n\n",
    "nul\0",
    "\u2028",
]
_LABELS = [None, "", " ", "Coil", " coil", "COIL ", "ingot"]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Generate all input tables, write them to ``folder`` and return its path."""
    rng = random.Random(seed)
    receivals = _generate_receivals(rng)
    solution = [
        {"id": key, "weight": rng.choice([0.0, rng.uniform(0, 900)])}
        for key in [*_IDS, None]
    ]
    submissions = _generate_submissions(rng, solution)
    submission_times = {
        "noisy": _BOUNDARY_DATES[0],
        "low": _BOUNDARY_DATES[0],
        "Zeros": None,
        "lost": _BOUNDARY_DATES[2],
    }
    notes = [
        {
            "submission_name": name,
            "submitted_at": timestamp,
            "model_family": "guess",
            "notes": rng.choice(_NOTES),
        }
        for name, timestamp in submission_times.items()
    ]
    return write_folder(
        folder,
        receivals=receivals,
        purchase_orders=_generate_orders(rng),
        materials=[
            {
                "rm_id": rng.choice(_MATERIAL_IDS),
                "alloy": rng.choice(_LABELS),
                "format_type": rng.choice(_LABELS),
            }
            for _ in range(20)
        ],
        transportation=_generate_weighings(rng, receivals),
        prediction_mapping=_generate_mapping(rng),
        solution=solution,
        submissions=submissions,
        submission_notes=notes,
        receival_lines=_generate_receival_lines(rng),
        upload_lines=_generate_upload_lines(rng, submissions),
    )


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.25:
        boundary = rng.choice(_BOUNDARY_DATES) + timedelta(
            days=rng.choice([0, 0, 7, 30, -150])
        )
        return boundary + timedelta(microseconds=rng.randint(-1, 1))
    return datetime(2015, 2, 1) - timedelta(
        days=int(1300 * rng.random() ** 1.5), hours=rng.choice([0, 0, 1, 12])
    )


def _random_timestamp_text(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_INVALID_TIMESTAMPS)
    suffix, offset_minutes = rng.choice(
        [
            ("", 0),
            ("Z", 0),
            (" Z", 0),
            (" +01:00", 60),
            ("-00:30", -30),
            ("+23:59", 1439),
        ]
    )
    text = (timestamp + timedelta(minutes=offset_minutes)).isoformat(
        rng.choice(" T")
    ) + suffix
    return text.removesuffix(" 00:00:00")


def _random_amount(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            NAN,
            0.0,
            -40.0,
            100.0,
            100.0,
            9000.0,
            *(rng.randint(1, 2400) / 8 for _ in range(12)),
        ]
    )


def _generate_receivals(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        arrived_at = _random_timestamp(rng)
        row = {
            "moment": arrived_at,
            "rm_id": rng.choice(_MATERIAL_IDS),
            "date_arrival": _random_timestamp_text(rng, arrived_at),
            "net_weight": _random_amount(rng),
            "ticket_no": rng.choice(
                [None, 1, rng.randint(2, 300), rng.randint(2, 5) * 2**30]
            ),
            "purchase_order_id": rng.choice([*_ORDER_IDS, 999]),
            "item_no": rng.choice([10, 10, 10, 20, 30, None]),
            "supplier_id": rng.choice([1, 1, 2, None]),
            "note": rng.choice(_NOTES),
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    infinite_weights = [
        (8, "2014-02-03", INF),
        (9, "2013-03-01", INF),
        (9, "2013-04-15", -INF),
        (6, "2012-06-01", -INF),
    ]
    for rm_id, day, weight in infinite_weights:
        order_line = {"purchase_order_id": 101 + rm_id, "item_no": 10}
        rows.append(
            {"rm_id": rm_id, "date_arrival": day, "net_weight": weight, **order_line}
        )
    rows += [
        {
            "rm_id": _HOT_MATERIAL,
            "date_arrival": "2014-03-03 03:03:03",
            "net_weight": 5.0,
            "ticket_no": 400,
        }
    ] * 120
    rng.shuffle(rows)
    return [{**row, "row_no": 3 * index - 50} for index, row in enumerate(rows)]


def _generate_orders(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(300):
        modified_at = _random_timestamp(rng)
        row = {
            "purchase_order_id": rng.choice(_ORDER_IDS),
            "item_no": rng.choice([10, 10, 20, 30, 40, None]),
            "rm_id": rng.choice(_MATERIAL_IDS),
            "supplier_id": rng.choice([1, 1, 2, None]),
            "quantity": INF if rng.random() < 0.03 else _random_amount(rng),
            "delivery_date": rng.choice(
                [
                    None,
                    *[modified_at.date() + timedelta(days=rng.randint(-40, 170))] * 9,
                ]
            ),
            "status": rng.choice(
                ["Open", " open ", "OPEN", "open", "Closed", " Cancelled", None]
            ),
            "modified_at": rng.choice([None, *[modified_at] * 9]),
        }
        rows += [
            row,
            *rng.choice(
                [
                    [],
                    [],
                    [row],
                    [{**row, "modified_at": modified_at + timedelta(minutes=1)}],
                ]
            ),
        ]
    rng.shuffle(rows)
    return rows


def _generate_weighings(rng: random.Random, receivals: list[dict]) -> list[dict]:
    rows = []
    for receival in rng.sample([row for row in receivals if "moment" in row], 250):
        gross_weight = (receival["net_weight"] or 0) + rng.choice([1000, 1050, 1051])
        time_offset = timedelta(
            hours=rng.choice([-2, 0, 2, 50]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        row = {
            "ticket_no": rng.choice([receival["ticket_no"]] * 9 + [777]),
            "transporter_name": rng.choice([None, "Zed", "abe", "Øst"]),
            "weighed_at": rng.choice([None, *[receival["moment"] + time_offset] * 5]),
            "gross_weight": rng.choice([None, NAN, *[gross_weight] * 5]),
            "tare_weight": rng.choice([None, 5000.0, *[1000.0] * 5]),
            "packaging_weight": rng.choice([None, NAN, 10.0]),
        }
        near_duplicate = {
            **row,
            "transporter_name": rng.choice([None, "Zed", "abe"]),
            "packaging_weight": None,
        }
        rows += [row, *rng.choice([[], [], [row], [near_duplicate]])]
    return rows


def _generate_mapping(rng: random.Random) -> list[dict]:
    rows = []
    for key in [*_IDS[2:], 555]:
        start = rng.choice(
            [date(2015, 1, 1)] * 3 + [date(2014, 8, 31), date(2016, 2, 29)]
        )
        end = start + timedelta(
            days=rng.choice([-5, -1, 0, 29, 29, 44, 149, 149, 364, 365])
        )
        rm_id = rng.choice([*_MATERIAL_IDS[:-1], 404])
        rows.append(
            {
                "id": key,
                "rm_id": rm_id,
                "forecast_start_date": start,
                "forecast_end_date": end,
            }
        )
    return rows


def _generate_submissions(rng: random.Random, solution: list[dict]) -> list[dict]:
    def make_predictions(factor: float, noise: float) -> list[tuple]:
        return [
            (row["id"], factor * row["weight"] + rng.uniform(0, noise))
            for row in solution
        ]

    forecasts = {
        "Zeros": make_predictions(0, 0),
        "zeros again": make_predictions(0, 0),
        "low": make_predictions(0.5, 40),
        "noisy": make_predictions(1, 300) + [(9999, -1.0), (9999, None)],
        "å high": make_predictions(1.5, 10),
        "repeats": make_predictions(1, 9)
        + [(3, 1.0), (3, NAN), (3, None), (None, 2.0)],
        "five gaps": make_predictions(1, 9)[4:-1] + [(1, NAN)],
        "many gaps": make_predictions(1, 9)[:20] + [(21, None)],
        "negative": make_predictions(1, 9)[1:] + [(1, -INF)],
        "infinite": make_predictions(1, 9)[1:] + [(1, INF)],
        "strangers": [(9999, 1.0)],
        "single": make_predictions(1, 9)[5:6],
    }
    rows = [
        {"submission_name": name, "id": key, "predicted_weight": value}
        for name, predictions in forecasts.items()
        for key, value in predictions
    ]
    rng.shuffle(rows)
    return rows


def _generate_receival_lines(rng: random.Random) -> list[dict]:
    values_by_column = {
        "rm_id": [
            "365",
            "365.0",
            "365.5",
            " 12 ",
            "3.65e2",
            '"7"',
            "NA",
            "",
            "x",
            "inf",
            str(2**63),
            "1e-2",
        ],
        "date_arrival": [
            "2014-01-01 00:30:00 +01:00",
            '"2014-05-05"',
            "2014-02-30",
            '"N/A"',
            "2014-01-01T01:02:03.5Z",
        ],
        "net_weight": [
            "12",
            "-1.5e3",
            ".5",
            "5.",
            "12 kg",
            '"12,5"',
            "-Infinity",
            "nan",
            "NAN",
            "1f",
            " NA",
            '""',
        ],
        "note": ['"a, ""b"", c"', "back\\", "", '"\\"', 'mid"quote'],
    }
    headers = [
        ["rm_id", "date_arrival", "net_weight"],
        ["note", '"net_weight"', "rm_id", "date_arrival", "rm_id"],
        ["note"],
    ]
    rows = [{"file_name": "only header.csv", "csv_line": "rm_id"}]
    rows += [
        {"file_name": f"{index}.csv", "csv_line": ",".join(header)}
        for index, header in enumerate(headers)
    ]
    for _ in range(300):
        index = rng.randrange(len(headers))
        values = [
            rng.choice(values_by_column[name.strip('"')]) for name in headers[index]
        ] + ["surplus"]
        rows.append(
            {
                "file_name": f"{index}.csv",
                "csv_line": ",".join(values[: rng.choice([0, 2, 3, 4, 5, 9])]),
            }
        )
    return rows


def _generate_upload_lines(rng: random.Random, submissions: list[dict]) -> list[dict]:
    keys = [*_IDS, "NA"]
    files = {
        ("flags", "a"): [
            "ID,predicted_weight",
            *(f"{key},{rng.choice(['True', 'FALSE'])}" for key in keys),
        ],
        ("flags and a gap", "a"): ["ID,predicted_weight", "1,true", "2,"],
        ("flags and numbers", "a"): ["ID,predicted_weight", "1,true"],
        ("flags and numbers", "b"): ["ID,predicted_weight", "2,1"],
        ("odd ids", "a"): [
            "ID,predicted_weight",
            *(f"{key},1e1" for key in keys),
            "1.5,-1",
            "x,-1",
            "",
        ],
        ("text", "a"): ["ID,predicted_weight", "1,2", "9999,tbd", "2,true"],
        ("lower case", "a"): ["id,prediction", "1,tbd"],
        ("one bad header", "a"): ["ID,predicted_weight", "1,1"],
        ("one bad header", "b"): ["ID, predicted_weight"],
        ("no records", "a"): ["predicted_weight,ID"],
        ("blank header", "a"): ["", "ID,predicted_weight"],
    }
    for row in submissions:
        key, value = (
            "" if row[name] is None else row[name]
            for name in ("id", "predicted_weight")
        )
        if rng.random() < 0.5:
            files.setdefault(
                (row["submission_name"], "a"), ["ID,predicted_weight"]
            ).append(f"{key},{value}")
        else:
            files.setdefault(
                (row["submission_name"], "b"), ['x,"predicted_weight",ID']
            ).append(f'"a,b",{value},{key}')
    return [
        {"submission_name": name, "file_name": file_name, "csv_line": line}
        for (name, file_name), lines in files.items()
        for line in lines
    ]
