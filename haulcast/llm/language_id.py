"""Compression-based language identification: text compresses best with a raw-content dictionary in its own language.

The same classifier handles texts of any length. Text is compressed as UTF-16, where even a match of a few letters
saves bytes. In UTF-8, short texts would not compress with any dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.llm.batches import elementwise_udf
from haulcast.llm.documents import text_or_empty

UNDETERMINED = "und"

# Use the fastest strategy with matches of at least four letters. Omit frame fields that dilute a short text's margin.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 7,
    "hash_log": 17,
    "window_log": 20,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}
# A long text would act as its own dictionary, so compress it in chunks and sum the compressed sizes.
_CHUNK_BYTES = 8192
_ASCII_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_SPACES = re.compile(b"  +")
_LANGUAGE_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "margin": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_documents: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from excerpts of a bounded sample of its texts.

    Each language's texts are hashed into ``sample_documents`` buckets. The text with the smallest hash in each bucket
    contributes ``excerpt_chars`` characters from a hash-derived offset, so duplicates count once and the sample depends
    only on the texts. Rows with a null label or no letters are excluded.
    """
    text = F.make_valid_utf8("text")
    text_hash = F.xxhash64(text)
    start = (
        F.pmod(
            F.shiftright(text_hash, 16),
            F.greatest(F.length(text) - excerpt_chars + 1, F.lit(1)),
        )
        + 1
    )
    candidate = F.struct(
        text_hash.alias("draw"),
        text.substr(start.cast("int"), F.lit(excerpt_chars)).alias("excerpt"),
    )
    samples = (
        labelled_docs.filter(F.col("lang").isNotNull() & has_letter())
        .select(
            "lang",
            F.pmod(text_hash, sample_documents).alias("slot"),
            candidate.alias("candidate"),
        )
        .groupBy("lang", "slot")
        .agg(F.min("candidate").alias("sampled"))
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("sampled"))["excerpt"], " "))
        .take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise InputError(
            f"The labels name more than max_languages = {max_languages} languages."
        )
    return {lang: _normalise_text(sample) for lang, sample in sorted(samples)}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each full text independently, adding a ``language`` struct of ``lang``, ``margin`` and ``rejected``.

    ``lang`` is the language whose dictionary compresses the text best, with ties broken by name. ``margin`` is the
    fraction of bytes saved (0 to 1) relative to the runner-up, or to a no-dictionary baseline if there is only one
    language. A text is ``rejected`` if its margin is below ``min_margin``. Null texts and texts without letters are
    rejected as ``und`` with margin 0, as are all texts if ``dictionaries`` is empty.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    classifier = _CompressionClassifier(broadcast_dicts)

    def classify(text: str) -> tuple[str, float, bool]:
        if not broadcast_dicts.value or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        lang, margin = classifier.winner(_normalise_text(text))
        return lang, margin, margin < min_margin

    return docs.withColumn(
        "language",
        elementwise_udf(classify, _LANGUAGE_RESULT_TYPE)(
            F.make_valid_utf8(text_or_empty())
        ),
    )


def has_letter() -> Column:
    """Return whether ``text`` contains a Unicode letter, or null if it is null."""
    return F.col("text").rlike(r"\p{L}")


def _normalise_text(text: str) -> bytes:
    """Lowercase the text and collapse each run of ASCII digits, punctuation and whitespace into a single space."""
    return _SPACES.sub(
        b" ", f" {text} ".lower().encode().translate(_ASCII_LETTERS_ONLY)
    )


@dataclass
class _CompressionClassifier:
    """Classifier that compares a text's compressed size across dictionaries. Compressors are built once per task."""

    dictionaries: Broadcast[dict[str, bytes]]

    def winner(self, normalised_text: bytes) -> tuple[str, float]:
        """Return the language with the smallest compressed size and the fraction of bytes saved over the runner-up."""
        data = _widened(normalised_text)
        (best_size, lang), *others = sorted(
            (_compressed_size(compressor, data), lang)
            for lang, compressor in self._entrants.items()
        )
        runner_up_size = (
            others[0][0] if others else _compressed_size(self._unaided, data)
        )
        return lang, max(0.0, 1 - best_size / runner_up_size)

    @cached_property
    def _entrants(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            lang: _build_compressor(content)
            for lang, content in self.dictionaries.value.items()
        }

    @cached_property
    def _unaided(self) -> zstandard.ZstdCompressor:
        return _build_compressor(b" ")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, **_COMPRESSION_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        _widened(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


def _widened(utf8_bytes: bytes) -> bytes:
    return utf8_bytes.decode().encode("utf-16-le")


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    return sum(
        len(compressor.compress(data[i : i + _CHUNK_BYTES]))
        for i in range(0, len(data), _CHUNK_BYTES)
    )
