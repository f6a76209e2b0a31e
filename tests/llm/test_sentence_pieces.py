import os
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from haulcast.llm import plans
from haulcast.llm.sentence_pieces import PieceModel, segmentation
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted_rows

TEXTS = [
    "a",
    "the the the",
    "Unbelievable   tokens,\n\tnaïve 漢字 😀",
    " leading and trailing ",
    "aaaaaaaaaaaa",
    "▁<s>",
]
TEXTS += [generate_text(seed, 12) for seed in range(30)]


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel(spark)


def compute_best_scores(model, text, n_best):
    """Return the top ``n_best`` segmentation scores for the text, using dynamic programming over its suffixes."""
    data = f" {text}".encode()
    scores = score_by_spelling(model)
    suffix_scores = {len(data): [0.0]}
    for start in reversed(range(len(data))):
        ends = (
            end for end in range(start + 1, len(data) + 1) if data[start:end] in scores
        )
        suffix_scores[start] = sorted(
            (
                scores[data[start:end]] + suffix_score
                for end in ends
                for suffix_score in suffix_scores[end]
            ),
            reverse=True,
        )[:n_best]
    return suffix_scores[0]


@cache
def score_by_spelling(model):
    return dict(sorted(zip(model.spellings, model.scores)))


@pytest.mark.parametrize("n_best", [1, 6])
def test_n_best_segmentations_are_optimal(spark, model, n_best):
    encoded_df = model.encode(
        make_documents_df(spark, enumerate(TEXTS)).coalesce(1), n_best
    )
    for text, scores, *candidates in encoded_df.select(
        "text", "n_best.score", *map(segmentation, range(n_best))
    ).collect():
        assert scores == pytest.approx(
            compute_best_scores(model, text, n_best), abs=1e-4
        )
        candidates = [tuple(ids) for ids in candidates if ids is not None]
        assert len(set(candidates)) == len(scores)
        for ids, score in zip(candidates, scores):
            assert b"".join(model.spellings[i] for i in ids).decode() == f" {text}"
            assert model.scores[list(ids)].sum() == pytest.approx(score, abs=1e-4)


def test_encoding_is_independent_of_other_rows_in_batch(spark, model):
    docs = make_documents_df(spark, enumerate(TEXTS))
    subset_rows = collect_sorted_rows(model.encode(docs.filter("doc_id IN (1, 4)")))
    assert subset_rows == [
        row
        for row in collect_sorted_rows(model.encode(docs.coalesce(1)))
        if row[0] in (1, 4)
    ]


def test_token_ids_are_compatible_with_sentencepiece_library(spark, model):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    texts = [text for text in TEXTS if "▁" not in text]
    actual_ids = [
        ids
        for _, ids in collect_sorted_rows(
            model.encode(make_documents_df(spark, enumerate(texts))), "doc_id", "ids"
        )
    ]
    assert processor.decode(actual_ids) == texts
    assert sum(map(len, actual_ids)) < 1.05 * sum(map(len, processor.encode(texts)))
    reference_df = spark.createDataFrame(
        list(enumerate(processor.encode(texts))), "id int, ids array<int>"
    )
    assert collect_sorted_rows(reference_df.select("id", model.decode("ids"))) == list(
        enumerate(texts)
    )


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
def test_round_trip_preserves_every_text(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    doc_ids = collect_sorted_rows(
        plans.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert collect_sorted_rows(
        plans.piece_encodings(spark, data_dir), "doc_id", "round_trip"
    ) == [(i, True) for (i,) in doc_ids]


@pytest.mark.parametrize("neighbours", [[], [(3, "word")]])
def test_null_and_empty_texts_have_one_empty_segmentation(spark, model, neighbours):
    encoded_df = model.encode(
        make_documents_df(spark, [(1, None), *neighbours, (2, "")]).coalesce(1)
    )
    assert (
        collect_sorted_rows(encoded_df, "ids", "n_best")[:2]
        == [([], [{"score": 0.0, "edits": []}])] * 2
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_id = model.spellings.index(b" word")
    lead_byte_id = model.spellings.index(b"\xc3")
    id_sequences = [
        None,
        [],
        [1, word_id, None, -5, 10**6, 0, 2],
        [word_id, lead_byte_id],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_sequences)), "id int, ids array<int>"
    ).coalesce(1)
    assert collect_sorted_rows(ids_df.select("id", model.decode("ids"))) == list(
        enumerate([None, "", "word", "word�"])
    )


def test_empty_input(model, no_docs):
    assert collect_sorted_rows(model.encode(no_docs).select(model.decode("ids"))) == []


def test_segmentation_uses_unigram_model_log_probabilities(spark, monkeypatch):
    # Mock a unigram model's fractional scores, favouring two-character pieces.
    def fake_get_score(processor, piece_id):
        return -1.25 if len(processor.id_to_piece(piece_id)) == 2 else -9.5

    monkeypatch.setattr(SentencePieceProcessor, "get_score", fake_get_score)
    unigram = PieceModel(spark)
    ((ids, n_best),) = collect_sorted_rows(
        unigram.encode(make_documents_df(spark, [(1, "there")])), "ids", "n_best"
    )
    assert [unigram.spellings[i] for i in ids] == [b" t", b"he", b"re"]
    assert [candidate["score"] for candidate in n_best] == pytest.approx(
        [-3.75, -9.5, -10.75, -10.75]
    )
