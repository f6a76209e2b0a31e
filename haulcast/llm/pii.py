"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run on the raw text and on a normalised copy in which homoglyphs, spelled-out digits and "at" or
"dot" substitutions are reversed. Matches in the normalised copy are mapped back to offsets in the source text.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import elementwise_udf
from haulcast.llm.deobfuscation import NormalisedText
from haulcast.llm.documents import text_or_empty

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)

Span = tuple[int, int]
Finding = tuple[str, int, int, bool]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` array with the ``kind``, ``start``, ``end`` and ``disguised`` flag of each PII match.

    Offsets are zero-based code points with an exclusive end. Findings are sorted by start, then in :data:`KINDS` order.
    Raw matches are the leftmost non-overlapping matches of each kind, excluding those that fail validation. An
    obfuscated match is added unless a raw match of the same kind contains it. Each row is scanned independently in
    linear time, and null or empty text has no findings.
    """
    return docs.withColumn(
        "personal_data",
        elementwise_udf(findings, _FINDINGS_TYPE)(F.make_valid_utf8(text_or_empty())),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``<EMAIL>``, merging overlapping matches and preserving nulls."""
    return docs.withColumn(
        "text", elementwise_udf(_redact_text, pa.string())(F.make_valid_utf8("text"))
    )


def findings(text: str) -> list[Finding]:
    """Return the PII findings for a single text, as described in :func:`find_personal_data`."""
    normalised, matches = NormalisedText(text), []
    has_obfuscation = normalised.text != text.lower()
    for kind, detect in _DETECTORS.items():
        raw_spans = list(detect(text))
        matches += [(kind, *span, False) for span in raw_spans]
        if has_obfuscation:
            mapped_spans = (
                normalised.source_span(*span) for span in detect(normalised.text)
            )
            matches += [
                (kind, *span, True)
                for span in mapped_spans
                if not _is_covered(span, raw_spans)
            ]
    return sorted(matches, key=lambda finding: finding[1])


def _is_covered(span: Span, sorted_spans: list[Span]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and sorted_spans[index - 1][1] >= span[1]


def _redact_text(text: str | None) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in findings(text or ""):
        if start >= cursor:
            parts += (text[cursor:start], f"<{kind.upper()}>")
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching ``@domain`` first because matching the local part first is quadratic in word length."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    """Yield the spans of 12- to 19-digit numbers that pass the Luhn check."""
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])[::-1]
        if (
            12 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_DETECTORS)
