"""Encode texts as their N-best SentencePiece segmentations, and decode token ids back into text.

Text is pre-tokenised by splitting between any two bytes that are never adjacent in a piece, which preserves
every possible segmentation. The resulting *words* are deduplicated per batch and segmented independently.
A text's N-best segmentations can differ from its best one only in the N - 1 words with the smallest score
gap between their best and second-best segmentations, so the lattice search is restricted to those words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from haulcast.errors import InputError
from haulcast.functions.numbers import as_column
from haulcast.llm.batches import chunked_udf
from haulcast.llm.documents import text_or_empty
from haulcast.llm.lattice import SEPARATOR, UNREACHABLE_SCORE, Lattice, PieceTrie

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# Scores are stored as fixed-point integers (millionths), so sums and tie comparisons are exact.
_SCORE_UNIT = 1e-6
_BYTE_PENALTY = 10.0
_BATCH_BYTES = 2 << 20

_IDS = pa.list_(pa.int32())
_EDIT = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS})
_SEGMENTATIONS = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT)}))
_ENCODING = pa.struct({"ids": _IDS, "n_best": _SEGMENTATIONS})


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, broadcast to the executors.

    ``model_file`` defaults to the model in the ``TOKENIZER_DIR`` directory. Unigram scores are already log
    probabilities. BPE models only provide ranks, which are converted to log probabilities using Zipf's law, so the
    best segmentation may differ from the one produced by BPE merges. Texts get the standard leading space but are
    not normalised, so decoding is lossless.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None):
        if model_file is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError("Name a SentencePiece model file, or set TOKENIZER_DIR.")
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL
        )
        self.spellings, self.scores, piece_to_id = _build_vocabulary(
            SentencePieceProcessor(model_file=model_file)
        )
        trie = PieceTrie.of(
            piece_to_id, np.round(self.scores / _SCORE_UNIT).astype(np.int64)
        )
        self._pieces = spark.sparkContext.broadcast(tuple(trie))
        self._spellings = spark.sparkContext.broadcast(
            pa.array([*self.spellings, b""], pa.binary())
        )

    def encode(self, docs: DataFrame, n_best: int = 4) -> DataFrame:
        """Add the columns ``ids`` (the text's best segmentation) and ``n_best`` (the top N, best first).

        Each ``n_best`` entry has a ``score`` (log probability) and ``edits`` relative to ``ids``, which are empty for
        the first entry; :func:`segmentation` applies them. If a text has fewer than N segmentations, all are returned.
        Tie-breaking depends only on the text. A null or empty text has no ids and one segmentation with score 0.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        trie_bc = self._pieces
        encode_udf = chunked_udf(
            lambda texts: _encode(PieceTrie(*trie_bc.value), n_best, texts),
            _ENCODING,
            _BATCH_BYTES,
        )
        encoding = encode_udf(F.make_valid_utf8(text_or_empty()).cast("binary"))
        return docs.withColumns({"ids": encoding["ids"], "n_best": encoding["n_best"]})

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids into text. Null input returns null.

        Control, unknown, null and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        piece_bytes_bc = self._spellings
        return chunked_udf(
            lambda id_lists: _decode(piece_bytes_bc.value, id_lists), pa.string()
        )(as_column(ids))


def segmentation(rank: int) -> Column:
    """Return the token ids of the ``n_best`` entry at the zero-based ``rank``, or null if it is out of range."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        edit_end = edit["start"] + edit["length"]
        return F.concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit_end + 1, F.size(ids)),
        )

    return F.aggregate(
        F.reverse(F.get("n_best", rank)["edits"]), F.col("ids"), apply_edit
    )


def _build_vocabulary(
    model: SentencePieceProcessor,
) -> tuple[list[bytes], np.ndarray, dict[bytes, int]]:
    """Return the bytes and log probability of each token id, and a mapping from piece bytes to id."""
    all_ids = range(model.get_piece_size())
    fallback_ids = [i for i in all_ids if model.is_byte(i)]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = [i for i in all_ids if not any(check(i) for check in special_checks)]
    if len(fallback_ids) != 256:
        raise InputError(
            "The model has no byte fallback, so it cannot spell every text."
        )

    piece_bytes = [b""] * len(all_ids)
    for i in fallback_ids:
        piece_bytes[i] = bytes([int(model.id_to_piece(i).strip("<>"), 16)])
    for i in regular_ids:
        piece_bytes[i] = model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()

    regular_scores = np.array([model.get_score(i) for i in regular_ids])
    if (regular_scores == np.round(regular_scores)).all():
        ranks = 1 + np.argsort(np.argsort(-regular_scores, kind="stable"))
        regular_scores = -np.log(ranks * (1 / ranks).sum())
    scores = np.full(len(all_ids), regular_scores.min() - _BYTE_PENALTY)
    scores[regular_ids] = regular_scores
    return (
        piece_bytes,
        scores,
        {
            piece_bytes[i]: i
            for i in fallback_ids + regular_ids
            if piece_bytes[i] != SEPARATOR
        },
    )


def _encode(trie: PieceTrie, n_best: int, texts: pa.Array) -> pa.Array:
    prefixed_texts = [b" " + text if text else b"" for text in texts.to_pylist()]
    if not any(prefixed_texts):
        return pa.array([([], [(0.0, [])])] * len(prefixed_texts), _ENCODING)
    distinct_words, words, text_offsets = _words(trie, prefixed_texts)
    lattice = Lattice(trie, distinct_words)
    ids_by_word = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lattice.counts)], lattice.ids
    )
    ids = ids_by_word.take(words).flatten()
    id_offsets = np.r_[0, np.cumsum(lattice.counts[words])]
    segmentations = [
        list(
            _iter_best_segmentations(
                lattice,
                n_best,
                words[start:end],
                id_offsets[start : end + 1],
                ids.to_numpy(),
            )
        )[:n_best]
        for start, end in zip(text_offsets, text_offsets[1:])
    ]
    columns = pa.ListArray.from_arrays(id_offsets[text_offsets], ids), pa.array(
        segmentations, _SEGMENTATIONS
    )
    return pa.StructArray.from_arrays(columns, fields=list(_ENCODING))


def _words(
    trie: PieceTrie, texts: list[bytes]
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary-encoded word sequence, and each text's offset into that sequence."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.r_[
        True, ~trie.joined.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]], True
    ]
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return (
        distinct_words,
        encoded.indices.to_numpy(),
        np.searchsorted(bounds, text_offsets),
    )


def _iter_best_segmentations(
    lattice: Lattice,
    n_best: int,
    words: np.ndarray,
    id_offsets: np.ndarray,
    ids: np.ndarray,
) -> Iterator[tuple[float, list]]:
    """Yield ``(score, edits)`` for one text's best segmentations. ``id_offsets`` locates its words in ``ids``."""
    best_score = int(lattice.scores[words].sum())
    score_gaps = lattice.regrets[words]
    yield best_score * _SCORE_UNIT, []
    candidates = np.sort(np.argsort(score_gaps, kind="stable")[: n_best - 1])
    candidates = candidates[score_gaps[candidates] < -UNREACHABLE_SCORE // 2]
    if not len(candidates):
        return
    baseline = [
        (
            int(id_offsets[i] - id_offsets[0]),
            ids[id_offsets[i] : id_offsets[i + 1]].tolist(),
        )
        for i in candidates
    ]
    for loss, alternative in lattice.n_best(words[candidates], n_best):
        if edits := [
            (start, len(old), new)
            for (start, old), new in zip(baseline, alternative)
            if new != old
        ]:
            yield (best_score - loss) * _SCORE_UNIT, edits


def _decode(piece_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode lists of token ids. ``piece_bytes`` must end with an empty entry, used for out-of-vocabulary ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    oov_index = len(piece_bytes) - 1
    pieces = piece_bytes.take(np.where((ids >= 0) & (ids < oov_index), ids, oov_index))
    offsets = np.r_[0, np.cumsum(pc.list_value_length(id_lists).fill_null(0))]
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    ).to_pylist()
    return pa.array(
        [text and text.removeprefix(b" ").decode(errors="replace") for text in texts],
        pa.string(),
    )
