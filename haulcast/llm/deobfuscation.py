"""Transducers that deobfuscate identifiers while tracking character offsets in the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

# Cyrillic, Greek and punctuation homoglyphs, keyed by the ASCII character they resemble.
_HOMOGLYPHS = {
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "l": "ӏ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "u": "υ",
    "v": "ν",
    "x": "х",
    "y": "у",
    "-": "‐‑‒–−",
    ".": "。",
}
# The words for 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Common top-level domains that are not also everyday English words.
_COMMON_TLDS = frozenset(
    "au biz br ca ch cn co com de edu es eu example fr gov info io jp net nl org ru uk".split()
)
# Common English words that can follow "dot" in ordinary prose.
_STOP_WORDS = frozenset(
    "about above after again an and are as at be because before below between but by can could did do does for from "
    "had has have he her here his if in into is it its like matrix may me my near next no not notation of off on once "
    "or our out over pattern plot product she should so than that the their then there they this to under until up "
    "us was we were when where which while who will with would you your".split()
)

_HOMOGLYPH_TO_ASCII = {
    homoglyph: ascii_char
    for ascii_char, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

_NON_LATIN = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_INVISIBLE = re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]+")
_BRACKETED = re.compile(r"[\[({<] ?(?:(at|@)|dot|\.) ?[\])}>] ?", re.IGNORECASE)

_DIGIT_NAME = rf"\b(?:{'|'.join(_DIGITS)})\b"
_NUMBER_SEPARATOR = r"(?: dot | point |, |[ .-])"
_SPELLED_NUMBER = re.compile(
    rf"{_DIGIT_NAME}(?:{_NUMBER_SEPARATOR}(?:{_DIGIT_NAME}|[0-9]+))*+"
)
_NUMBER_PART = re.compile(
    rf"({_DIGIT_NAME})|(?<=[^0-9])(?:, |[ -])(?={_DIGIT_NAME})|( dot | point )"
)
_DIGIT_BEFORE = re.compile(r"(?<=[0-9][ .-])|(?<=[0-9] dot )|(?<=\+)")
_SPELLED_PLUS = re.compile(r"plus(?<!\wplus) ?(?=[0-9])")

# Labels exclude the words "at" and "dot", so the same span of text is not scanned twice.
_DOMAIN_LABEL = r"(?!(?:at|dot)[ _-])[a-z0-9]++(?:-(?!(?:at|dot)[ _-])[a-z0-9]++)*+"
_DOT = r"[ _-]{1,2}dot[ _-]{1,2}| \. "
_SPELLED_DOT = re.compile(_DOT)
_AT_DOMAIN = re.compile(
    rf"(?<=[a-z0-9])(@| @ |[ _-]{{1,2}}at[ _-]{{1,2}})({_DOMAIN_LABEL})(?:(?:\.|{_DOT})({_DOMAIN_LABEL}))+"
)
# Matches the reverse of an email local part that ends like "jane42" or "jane.doe".
_REVERSED_MAILBOX = re.compile(r"[0-9]++[._+]?[a-z]|[a-z0-9]++[._+][a-z0-9]")
_DOTTED_LABELS = re.compile(
    rf"dot(?<=[a-z0-9][ _]dot)[ _]{_DOMAIN_LABEL}(?:[ _]dot[ _]{_DOMAIN_LABEL})*+(@)?"
)
_ANY_DOT = re.compile("[ _]dot[ _]")
_DOT_BETWEEN_DIGITS = re.compile("(?<=[0-9]) dot (?=[0-9])")

# A text edit as (start, end, replacement), where end is exclusive.
Edit = tuple[int, int, str]


class NormalisedText:
    """Deobfuscated text whose spans can be mapped back to source offsets."""

    def __init__(self, source: str):
        # ASCII folding and lowercasing both map characters one-to-one, so offsets are preserved.
        folded = (
            source.translate(_ASCII_FOLDING_TABLE)
            if _NON_LATIN.search(source)
            else source
        )
        self.text = folded.replace("İ", "i").lower()
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in _TRANSDUCERS:
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced the given non-empty span."""
        for alignment in reversed(self._alignments):
            start = _source_span(alignment, start)[0]
            end = _source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts = []
        alignment = [(0, 0, 0, 0)]
        input_pos = 0
        output_pos = 0
        for start, end, replacement in edits:
            output_pos += start - input_pos
            alignment.append((output_pos, output_pos + len(replacement), start, end))
            parts += (self.text[input_pos:start], replacement)
            input_pos = end
            output_pos = output_pos + len(replacement)
        if parts:
            self.text = "".join(parts) + self.text[input_pos:]
            self._alignments.append(alignment)


def _source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map an output character position to its input span, given the output and input spans of all edits."""
    _, output_end, start, end = alignment[
        bisect_right(alignment, position, key=lambda edit: edit[0]) - 1
    ]
    input_pos = end + position - output_end
    return (start, end) if position < output_end else (input_pos, input_pos + 1)


class _AsciiFoldingTable(dict):
    """A ``str.translate`` table that folds full-width and styled characters, homoglyphs and Unicode digits to ASCII."""

    def __missing__(self, codepoint: int) -> str:
        char = chr(codepoint)
        folded = (
            _HOMOGLYPH_TO_ASCII.get(char)
            or str(unicodedata.decimal(char, ""))
            or unicodedata.normalize("NFKC", char)
        )
        self[codepoint] = folded if len(folded) == 1 and folded.isascii() else char
        return self[codepoint]


_ASCII_FOLDING_TABLE = _AsciiFoldingTable()


def _remove_invisible_chars(text: str) -> Iterator[Edit]:
    return (
        (*match.span(), "")
        for match in _INVISIBLE.finditer("" if text.isascii() else text)
    )


def _decode_bracketed_symbols(text: str) -> Iterator[Edit]:
    """Decode bracketed symbols such as ``[at]``, ``(dot)`` and ``[.]``, removing the surrounding spaces."""
    prev_end = 0
    for match in _BRACKETED.finditer(text):
        has_leading_space = match.start() > prev_end and text[match.start() - 1] == " "
        yield match.start() - has_leading_space, (prev_end := match.end()), (
            "@" if match[1] else "."
        )


def _decode_spelled_digits(text: str) -> Iterator[Edit]:
    """Decode digit words adjacent to a digit or another digit word. Isolated digit words are left unchanged."""
    for number in _SPELLED_NUMBER.finditer(text):
        if number[0] not in _DIGITS or _DIGIT_BEFORE.match(text, number.start()):
            for part in _NUMBER_PART.finditer(text, *number.span()):
                yield *part.span(), "." if part[2] else _DIGITS.get(part[1], "")


def _decode_spelled_plus(text: str) -> Iterator[Edit]:
    return ((*match.span(), "+") for match in _SPELLED_PLUS.finditer(text))


def _decode_spelled_domains(text: str) -> Iterator[Edit]:
    """Decode domains like ``at example dot com``. Since "at" is a common word, the match must look like an email."""
    for match in _AT_DOMAIN.finditer(text):
        dot_edits = [
            (*dot.span(), ".")
            for dot in _SPELLED_DOT.finditer(text, match.end(1), match.end())
        ]
        if match[1] == " at " and not _is_likely_email(text, match):
            continue
        if match[1] != "@":
            yield *match.span(1), "@"
        yield from dot_edits


def _is_likely_email(text: str, match: re.Match) -> bool:
    """Check whether a match looks like an email address.

    After a spelled-out "dot", any alphabetic TLD that is not a stop word is accepted. Otherwise it must be a common TLD.
    """
    if match[2] in ("a", "the", "www"):
        return False
    if text[match.start() : match.start(3)].rstrip(" _-").endswith("dot"):
        return match[3].isalpha() and len(match[3]) > 1 and match[3] not in _STOP_WORDS
    local_part = text[text.rfind(" ", 0, match.start()) + 1 : match.start()]
    has_email_hint = _SPELLED_DOT.search(match[0]) or _REVERSED_MAILBOX.match(
        local_part[::-1]
    )
    return match[3] in _COMMON_TLDS and bool(has_email_hint)


def _decode_inner_dots(text: str) -> Iterator[Edit]:
    """Decode a spelled-out "dot" between digits or in the local part of an email address."""
    for match in _DOTTED_LABELS.finditer(text):
        dot_pattern = _ANY_DOT if match[1] else _DOT_BETWEEN_DIGITS
        yield from (
            (*dot.span(), ".")
            for dot in dot_pattern.finditer(text, match.start() - 1, match.end())
        )


_TRANSDUCERS = (
    _remove_invisible_chars,
    _decode_bracketed_symbols,
    _decode_spelled_digits,
    _decode_spelled_plus,
    _decode_spelled_domains,
    _decode_inner_dots,
)
