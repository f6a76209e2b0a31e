import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from haulcast.llm.plans import read_table
from haulcast.llm.sentence_pieces import PieceModel
from haulcast.session import materialised
from tests.llm.support import make_documents_df, write_table
from tests.support import collect_sorted_rows


def stage_outputs(spark, folder):
    outputs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialised(stage(spark, outputs[-1], folder)))
    return outputs


@pytest.fixture(scope="module")
def planted(spark, sample, tmp_path_factory):
    """Sample corpus plus synthetic rows: a text with no letters, and exact and near duplicates of the longest text."""
    rows = collect_sorted_rows(
        read_table(spark, sample, "documents"), "doc_id", "text", "lang", "source"
    )
    _, text, *labels = max(rows, key=lambda row: len(row[1]))
    rows += [
        (1000, "12 34 56", *labels),
        (1001, text, *labels),
        (1002, text + " end", *labels),
    ]
    return write_table(
        tmp_path_factory.mktemp("planted"), "documents", make_documents_df(spark, rows)
    )


def test_each_stage_transforms_previous_stage_output(spark, planted):
    *stage_dfs, encoded_df = stage_outputs(spark, planted)
    raw, identified, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )
    assert (
        set(raw) > set(identified) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert len(identified) > 0.97 * len(raw) and 1000 not in dict(identified)
    assert exact_deduped == sorted(
        {text: (doc_id, text) for doc_id, text in identified}.values()
    )
    assert 1001 in dict(near_deduped) and 1002 not in dict(near_deduped)
    assert len(mixed) > len(set(mixed))
    assert (
        collect_sorted_rows(
            encoded_df.select("doc_id", PieceModel(spark).decode("ids"))
        )
        == mixed
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, planted)
    ) == collect_sorted_rows(encoded_df)


def test_edge_case_rows_preserve_all_columns(spark, odd_corpus):
    raw_df, *stage_dfs, encoded_df = stage_outputs(spark, odd_corpus)
    for df in stage_dfs:
        assert df.dtypes == raw_df.dtypes
        assert set() < set(collect_sorted_rows(df)) <= set(collect_sorted_rows(raw_df))
    assert encoded_df.count() == stage_dfs[-1].count()


def test_unlabelled_corpus_keeps_texts_and_logs_warning(spark, planted, caplog):
    docs = read_table(spark, planted, "documents").withColumn(
        "lang", F.lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, planted)
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(docs) if any(map(str.isalpha, row[1]))
    ]
    assert (
        filtered_df.count() > 0.97 * docs.count()
        and "No document has a language label" in caplog.text
    )


def test_empty_input(spark, no_docs, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_table(tmp_path, "documents", no_docs))
        )
        == []
    )
