"""Parse CSV fields and manually entered labels into typed values.

Each ``parse_*`` function returns null for invalid input. Spark's built-in casts are more
lenient (``1f`` and ``0x1p3`` are doubles, ``yes`` is a boolean), so the format is validated first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulcast.functions.numbers import as_column

# Missing-value markers used in spreadsheet and dataframe exports, matched exactly.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANTISSA = r"(?>\d+\.?\d*|\.\d+)"
_NUMBER = rf"^ *[+-]?(?:{_MANTISSA}(?:[eE][+-]?\d+)?|(?i:inf|infinity)) *\z"
_MODERATE_NUMBER = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})? *\z"
_PLAIN_WHOLE_NUMBER = r"^[+-]?\d++(?:\.0*)?\z"

# Matches a field and its trailing comma. An unclosed quote, as in a truncated line, consumes the rest of the line.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^,]*+)(?:,|\z)'
_QUOTED_FIELD = r'^"([^"]*+(?:""[^"]*+)*+)"?'


def is_missing(column: str) -> Column:
    """Return true for null or any of ``MISSING_TOKENS``."""
    return F.expr(f"nvl(string({column}), '') IN {MISSING_TOKENS}")


def missing_to_null(column: str) -> Column:
    """Replace missing-value tokens with null."""
    return F.expr(f"if({column} IN {MISSING_TOKENS}, NULL, {column})")


def parse_number(column: str) -> Column:
    """Parse decimal or scientific notation, ``inf`` or ``infinity`` as a double, ignoring surrounding spaces."""
    return F.expr(
        f"if({column} RLIKE r'{_NUMBER}', try_cast({column} AS double), NULL)"
    )


def parse_whole_number(column: str) -> Column:
    """Parse an integer-valued number, such as ``365``, ``365.0`` or ``3.65e2``, as a bigint.

    A double would corrupt ids beyond 53 bits, so non-plain notation is cast through a decimal. That cast drops any
    fractional part, so the result is accepted only if the significant digits are unchanged.
    """
    integer_sql = f"string(try_cast({column} AS decimal(38, 0)))"
    significant_digits_sql = (
        f"btrim(regexp_replace({column}, '[eE].*|[^0-9]', ''), '0')"
    )
    normalised_sql = f"""
        CASE WHEN {column} RLIKE r'{_PLAIN_WHOLE_NUMBER}' THEN substring_index({column}, '.', 1)
        WHEN {column} RLIKE r'{_MODERATE_NUMBER}' AND {significant_digits_sql} = btrim({integer_sql}, '-0') THEN {integer_sql} END"""
    return F.expr(f"try_cast({normalised_sql} AS bigint)")


def parse_boolean(column: str) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return F.expr(
        f"CASE lower({column}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def split_fields(line: str) -> Column:
    """Split a CSV line into an array of fields, preserving quotes. May include an extra trailing empty field."""
    return F.expr(_fields(line))


def unquote(field: str) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    return F.expr(_unquote_sql(field))


def field_values(line: str) -> Column:
    """Split a CSV line, such as a header, into unquoted fields. May include an extra trailing empty field."""
    return F.expr(f"transform({_fields(line)}, field -> {_unquote_sql('field')})")


def normalise_status(status: Column | str) -> Column:
    """Trim and lowercase a manually entered status."""
    return F.lower(F.trim(status))


def series_label(rm_id: Column | str) -> Column:
    """Build the legend label for a material's series, such as ``RM ID 7``."""
    return F.concat(F.lit("RM ID "), as_column(rm_id).cast("string"))


def _fields(line: str) -> str:
    return f"""if(contains({line}, '"'), regexp_extract_all({line}, r'{_CSV_FIELD}'), split({line}, ','))"""


def _unquote_sql(field: str) -> str:
    unquoted_sql = (
        f"""replace(regexp_replace({field}, r'{_QUOTED_FIELD}', '$1'), '""', '"')"""
    )
    return f"""if(startswith({field}, '"'), {unquoted_sql}, {field})"""
