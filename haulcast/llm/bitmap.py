"""Bitmap pre-filter for selective joins, which avoids shuffling rows that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap is broadcast, so it is capped at this many rows (one 64-bit word each) regardless of input size.
_MAX_WORDS = 1 << 20


class DigestBitmap:
    """Approximate membership filter on a 64-bit ``digest`` column. Probed DataFrames need a column of the same name.

    There are no false negatives. The false positive rate is about 1 in 70 for a million members and approaches 100% for
    several hundred million. A saturated bitmap filters nothing out, but does not affect correctness.
    """

    def __init__(self, members: DataFrame):
        self._words = members.groupBy(_word_index().alias("word")).agg(
            F.bit_or(_bit_mask()).alias("bits")
        )

    def hits(self, df: DataFrame) -> DataFrame:
        """Return the rows that may be members, including false positives."""
        return self._probe(df, "semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows that are definitely not members."""
        return self._probe(df, "anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        is_set = (_word_index() == F.col("word")) & (
            _bit_mask().bitwiseAND(F.col("bits")) != 0
        )
        return df.join(F.broadcast(self._words), is_set, how)


def _word_index() -> Column:
    return F.pmod(F.shiftright("digest", 6), _MAX_WORDS)


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(digest & 63))")
