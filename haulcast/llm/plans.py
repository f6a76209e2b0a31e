"""Corpus processing jobs. Each applies one operator to a full table in a data folder and returns row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.collocations import score_collocations, top_collocations
from haulcast.llm.documents import text_or_empty
from haulcast.llm.exact_dedup import find_exact_duplicates
from haulcast.llm.language_id import fit_dictionaries, identify_languages
from haulcast.llm.main_text import extract_main_text
from haulcast.llm.merkle import (
    LEAF_FIELDS,
    build_manifest,
    compute_root_from_proof,
    build_inclusion_proofs,
    leaf_digest,
)
from haulcast.llm.mixing import assign_round_robin_weights, plan_mix
from haulcast.llm.phrase_counts import count_phrases
from haulcast.llm.pii import KINDS, find_personal_data
from haulcast.llm.quality import evaluate_document_quality
from haulcast.llm.sentence_pieces import PieceModel
from haulcast.llm.simhash import find_near_duplicates
from haulcast.llm.suffix_dedup import remove_repeated_substrings
from haulcast.llm.warc_reader import read_archives
from haulcast.llm.warc_writer import write_archives
from haulcast.session import scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and report each document's removal counts and remaining-text hash."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, using revisit records for duplicate payloads, and read the records back."""
    files = write_archives(
        read_table(spark, folder, "pages"),
        scratch_path(spark, "archives"),
        min_revisit_bytes=0,
    )
    return read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a hash of each document's unobfuscated PII findings, plus the spans of all its findings."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(unobfuscated, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    unobfuscated = F.filter("personal_data", lambda finding: ~finding["disguised"])
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_findings, KINDS),
        F.sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
        (F.size("personal_data") - F.size(unobfuscated))
        .cast("long")
        .alias("n_disguised"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, selecting the largest id as the one to keep."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest"
    ).drop("key")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using ``source`` as the host."""
    return evaluate_document_quality(
        read_table(spark, folder, "documents"), host="source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_rate", "host_rejected"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's four best subword segmentations and whether the best decodes to the original text."""
    model = PieceModel(spark, model_file)
    return model.encode(read_table(spark, folder, "documents"), n_best=4).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "n_best",
        (model.decode("ids") == text_or_empty()).alias("round_trip"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (edges: Hamming distance <= 4)."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, fitting dictionaries with a one-third holdout. Null ids are never held out."""
    docs = read_table(spark, folder, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(docs, fit_dictionaries(docs.filter(~is_holdout))).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.margin").alias("score"),
        "language.rejected",
    )


def manifest_audit(docs: DataFrame, fanout: int = 3) -> DataFrame:
    """Build a Merkle manifest for ``docs`` and verify each ``received_text`` against it using an inclusion proof."""
    received_digest = leaf_digest(
        [name.replace("text", "received_text") for name in LEAF_FIELDS]
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    return (
        build_inclusion_proofs(build_manifest(docs, fanout, received=received_digest))
        .withColumns(
            {
                "proof_sha256": F.sha2(siblings, 256),
                "folded_root": compute_root_from_proof("received", "proof"),
            }
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
            "verified",
        )
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases with at least 100 occurrences."""
    counts = count_phrases(
        read_table(spark, folder, "documents"), max_words=5, min_count=100
    )
    return top_collocations(score_collocations(counts, absorb_percent=100), k=2000)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
