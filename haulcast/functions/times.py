"""Helpers for timezone-naive UTC timestamps. All expressions are independent of the session time zone."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.functions.numbers import as_column

_OFFSET = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_ISO_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?: ?{_OFFSET})?)?\z"
)

# The most common format: whole seconds, optionally followed by a whole-hour offset.
_TIMESTAMP_TEMPLATE = "2014-01-01 00:00:00"
_OFFSET_HOURS_BY_SUFFIX = {"": 0, "Z": 0} | {
    f"{separator}{hours:+03d}:00": hours
    for hours in sorted(range(-12, 15), key=abs)
    for separator in (" ", "")
}

_MONTHS = "January February March April May June July August September October November December".split()
_PATTERN_TOKEN = re.compile(r"'(?:[^']|'')*'|([A-Za-z])\1*|.", re.DOTALL)
# Regex for each supported field of a Spark datetime pattern.
_FIELD_REGEXES = {
    **dict.fromkeys("M L d H h K k m s".split(), r"\d\d?"),
    **dict.fromkeys("yy MM LL dd HH hh KK kk mm ss".split(), r"\d\d"),
    **dict.fromkeys(["y", "yyyy"], r"(?!0000)\d{4}"),
    **{"D": r"\d{1,3}", "DDD": r"\d{3}", "a": "AM|PM"},
    **{"S" * digits: rf"\d{{{digits}}}" for digits in range(1, 10)},
    **{"MMM": "|".join(month[:3] for month in _MONTHS), "MMMM": "|".join(_MONTHS)},
    **{"x": r"[+-]\d\d(?:\d\d)?", "xx": r"[+-]\d{4}", "xxx": r"[+-]\d\d:\d\d"},
    **{
        "X": r"Z|[+-]\d\d(?:\d\d)?",
        "XX": r"Z|[+-]\d{4}",
        "XXX": r"Z|[+-]\d\d:\d\d",
        "ZZZZZ": r"Z|[+-]\d\d:\d\d",
    },
    **dict.fromkeys(["Z", "ZZ", "ZZZ"], r"[+-]\d{4}"),
    **{
        "O": r"GMT(?:[+-]\d\d?(?::\d\d)?)?",
        **dict.fromkeys(["OOOO", "ZZZZ"], r"GMT(?:[+-]\d\d:\d\d)?"),
    },
    **{
        "VV": r"[\w/:+-]+",
        "zzzz": r"[A-Z][A-Za-z ]+",
        **dict.fromkeys(["z", "zz", "zzz"], "[A-Z]+"),
    },
}


def parse_utc(column: str) -> Column:
    """Parse an ISO-style string as a timezone-naive UTC timestamp, returning null if it is invalid.

    Accepts a date, optionally followed by a time with up to six fractional digits and then ``Z`` or
    an offset. Strings without an offset are treated as UTC. Spark's cast validates the date and time but
    discards the offset, so the offset is subtracted afterwards.

    Parsing dominates the cost of most jobs, so a fast path detects the common format by its separators alone.
    Other strings fall back to the regex, which takes three times as long.
    """

    def substring_sql(start: int, size: int | str) -> str:
        # Valid input is ASCII, and slicing bytes avoids a scan for character boundaries.
        return f"string(substring(binary({column}), {start}, {size}))"

    width = len(_TIMESTAMP_TEMPLATE)
    length_sql = f"octet_length({column})"
    separator_checks = [
        f"{substring_sql(pos, 1)} = '{char}'"
        for pos, char in enumerate(_TIMESTAMP_TEMPLATE, start=1)
        if char in "-:"
    ]
    offset_hours_sql = f"try_element_at(from_json('{json.dumps(_OFFSET_HOURS_BY_SUFFIX)}', 'map<string, int>'), {substring_sql(width + 1, 8)})"
    fast_path_sql = f"""
        CASE WHEN {" AND ".join(separator_checks)} AND {substring_sql(width, 1)} >= '0' AND {substring_sql(width, 1)} <= '9'
        THEN try_cast({substring_sql(1, width)} AS timestamp_ntz) - cast({offset_hours_sql} AS interval hour) END"""

    offset_minutes_sql = f"(int({substring_sql(-5, 2)}) * 60 + int({substring_sql(-2, 2)})) * if({substring_sql(-6, 1)} = '-', -1, 1)"
    fallback_sql = f"""
        CASE WHEN {column} NOT RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN NULL
        WHEN {length_sql} > {width} AND {substring_sql(-3, 1)} = ':'
        THEN try_cast({substring_sql(1, f"{length_sql} - 6")} AS timestamp_ntz) - cast({offset_minutes_sql} AS interval minute)
        ELSE try_cast({column} AS timestamp_ntz) END"""
    return F.expr(
        f"if({column} >= '0001', coalesce({fast_path_sql}, {fallback_sql}), NULL)"
    )


def parse_utc_with_format(text: Column | str, time_format: str) -> Column:
    """Like :func:`parse_utc` for text in exactly the layout of a Spark datetime pattern, such as ``dd.MM.yyyy HH:mm``.

    Spark's parser also takes signed and longer years, the year 0 and names in any case, so the shape is checked first.
    Fields need all their digits, and names are English, as in ``Mar`` and ``PM``.
    """
    tokens = [match[0] for match in _PATTERN_TOKEN.finditer(time_format)]
    matches_format = as_column(text).rlike(
        rf"^{''.join(map(_token_to_regex, tokens))}\z"
    )
    naive_regex = "".join(
        "(?!)" if token[0] in "VzOXxZ" else _token_to_regex(token) for token in tokens
    )
    # Mark strings without a time zone as UTC, or Spark would parse them in the session time zone.
    parsed_as_utc = F.try_to_timestamp(
        F.concat(F.lit("Z "), text), F.lit(f"X {time_format}")
    )
    parsed_with_zone = F.try_to_timestamp(text, F.lit(time_format))
    return instant_to_utc(
        F.when(as_column(text).rlike(rf"^{naive_regex}\z"), parsed_as_utc).when(
            matches_format, parsed_with_zone
        )
    )


def instant_to_utc(instant: Column | str) -> Column:
    """Convert a timezone-aware timestamp to naive UTC. A plain cast would use the session time zone."""
    return utc_literal(date(1970, 1, 1)) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def as_utc_datetime(value: str | date | datetime) -> datetime:
    """Convert a Python value to a naive UTC datetime. A date without a time is treated as midnight."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_literal(value: str | date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc_datetime(value).isoformat(sep=' ')}'")


def day_label(day: Column | str) -> Column:
    """Format a date as an English axis label, such as ``Jan 05``."""
    return F.concat_ws(
        " ", F.monthname(day), F.lpad(F.dayofmonth(day).cast("string"), 2, "0")
    )


def _token_to_regex(part: str) -> str:
    """Convert a datetime pattern token (a field, literal or optional-section bracket) to a regex."""
    if part in _FIELD_REGEXES:
        return f"(?:{_FIELD_REGEXES[part]})"
    if part.isascii() and part.isalpha():
        raise InputError(f"Time layouts cannot use the field {part}.")
    if part.startswith("'"):
        return re.escape(part[1:-1].replace("''", "'") or "'")
    return {"[": "(?:", "]": ")?"}.get(part) or re.escape(part)
