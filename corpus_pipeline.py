"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All stages except the last return rows of ``docs``
with every input column preserved, regardless of its name. Null texts are treated as empty, ids may be null or
duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.documents import materialise
from haulcast.llm.exact_dedup import drop_exact_duplicates
from haulcast.llm.language_id import fit_dictionaries, has_letter, identify_languages
from haulcast.llm.mixing import assign_round_robin_weights, mix_documents, plan_mix
from haulcast.llm.plans import (
    MAX_BIT_DISTANCE,
    MAX_EPOCHS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read_table,
)
from haulcast.llm.sentence_pieces import PieceModel
from haulcast.llm.simhash import drop_near_duplicates

_log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on labelled documents, then drop documents with no letters or no identified language.

    If no document has a ``lang`` label to fit on, log a warning and keep every document that contains a letter.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        _log.warning(
            "No document has a language label, so none is dropped for its language"
        )
        return docs.filter(has_letter())
    identified = identify_languages(
        docs.select("text", F.struct("*").alias("document")), dictionaries
    )
    return identified.filter("NOT language.rejected").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping one row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their id."""
    return mix_documents(
        docs,
        plan_mix(
            docs,
            assign_round_robin_weights(docs, SOURCE_WEIGHTS),
            max_epochs=MAX_EPOCHS,
        ),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as its best SentencePiece ids, with the n-best alternatives stored as edits to those ids."""
    encoded = PieceModel(spark).encode(docs)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "n_best",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
