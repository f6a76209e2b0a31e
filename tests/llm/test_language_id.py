import re
import zlib

import pytest
import zstandard
from pyspark.sql import functions as F

from haulcast.errors import InputError
from haulcast.llm import language_id, plans
from haulcast.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    write_table,
)
from tests.support import collect_sorted_rows

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": ("sk", "ul", "vik", "or", "dag", "hej"),
    "south": ("ma", "ri", "ño", "la", "zio", "pé"),
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (i, generate_text(i, 100, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(60)
    ]
    rows += [(1, "unlabelled", None), (2, "12 34", "digits"), (3, None, "none")]
    return fit_dictionaries(make_documents_df(spark, rows))


def predict_languages(spark, dictionaries, texts):
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), dictionaries
    )
    return [
        (language["lang"], language["rejected"])
        for _, language in collect_sorted_rows(predictions_df, "doc_id", "language")
    ]


def test_held_out_documents_are_identified(spark, larger_sample):
    labels = dict(
        collect_sorted_rows(
            plans.read_table(spark, larger_sample, "documents"), "doc_id", "lang"
        )
    )
    rows = collect_sorted_rows(plans.language_predictions(spark, larger_sample))
    assert [row[:2] for row in rows] == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in labels
    ]
    assert all(0 <= score <= 1 for *_, score, _ in rows)
    held_out = [
        (lang == labels[i], rejected)
        for i, is_held_out, lang, _, rejected in rows
        if is_held_out
    ]
    assert sum(correct for correct, _ in held_out) > 0.97 * len(held_out)
    assert sum(rejected for _, rejected in held_out) < 0.02 * len(held_out)


def test_short_and_long_texts_match_reference_classifier(spark, sample):
    docs = plans.read_table(spark, sample, "documents")
    texts = [
        text[:length]
        for (text,) in collect_sorted_rows(docs, "text")[::4]
        for length in (30, 127, 128, None)
    ]
    texts += [row[1] for row in EDGE_CASE_ROWS[3:]]
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, **language_id._COMPRESSION_PARAMS
    )
    compressors = {}
    for lang, content in (fitted_dicts := fit_dictionaries(docs)).items():
        zstd_dict = zstandard.ZstdCompressionDict(
            content.decode().encode("utf-16-le"), zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=parameters)
        compressors[lang] = zstandard.ZstdCompressor(
            compression_params=parameters, dict_data=zstd_dict
        )

    def classify(text):
        data = re.sub("[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ").encode(
            "utf-16-le"
        )
        chunks = [data[i : i + 8192] for i in range(0, len(data), 8192)]
        sizes = sorted(
            (sum(len(compressor.compress(chunk)) for chunk in chunks), lang)
            for lang, compressor in compressors.items()
        )
        return (
            (sizes[0][1], 1 - sizes[0][0] / sizes[1][0])
            if any(map(str.isalpha, text))
            else ("und", 0)
        )

    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), fitted_dicts
    )
    actual = collect_sorted_rows(
        predictions_df.select("doc_id", "language.lang", "language.margin")
    )
    assert actual == [(i, *classify(text)) for i, text in enumerate(texts)]


def test_held_out_labels_do_not_leak_into_predictions(spark, sample, tmp_path):
    corrupted_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "xx"
    ).otherwise(F.col("lang"))
    folder = write_table(
        tmp_path,
        "documents",
        plans.read_table(spark, sample, "documents").withColumn("lang", corrupted_lang),
    )
    assert collect_sorted_rows(
        plans.language_predictions(spark, folder)
    ) == collect_sorted_rows(plans.language_predictions(spark, sample))


def test_fit_uses_only_labelled_texts_with_letters(dictionaries):
    assert list(dictionaries) == ["north", "south"]


def test_prediction_uses_full_normalised_text(spark, dictionaries):
    mixed_text = (
        generate_text(100, 2000, SYLLABLES["north"])
        + " "
        + generate_text(101, 40_000, SYLLABLES["south"])
    )
    uppercase_text = (
        generate_text(102, 30, SYLLABLES["north"]).upper().replace(" ", "!! ")
    )
    assert predict_languages(spark, dictionaries, [mixed_text, uppercase_text]) == [
        ("south", False),
        ("north", False),
    ]


def test_short_snippets_are_identified(spark, larger_sample):
    docs = plans.read_table(spark, larger_sample, "documents")
    snippets_df = docs.filter("doc_id % 2 = 1").withColumn(
        "text", F.expr("concat_ws(' ', slice(split(text, ' '), 9, 5))")
    )
    predictions_df = identify_languages(
        snippets_df.filter("text <> ''"),
        fit_dictionaries(docs.filter("doc_id % 2 = 0")),
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(language.lang = lang))", "avg(int(language.rejected))"
    ).first()
    assert accuracy > 0.9 and rejection_rate < 0.05


def test_low_margin_prediction_is_rejected_but_reports_language(spark, dictionaries):
    assert predict_languages(spark, dictionaries, ["совсем другой язык"]) == [
        ("north", True)
    ]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert (
        predict_languages(spark, dictionaries, [None, "", " \n", "12 + ½ €"])
        == [("und", True)] * 4
    )


def test_single_language_is_compared_with_no_dictionary_baseline(spark, dictionaries):
    texts = [generate_text(200, 80, SYLLABLES["north"]), "совсем другой язык"]
    assert predict_languages(spark, {"north": dictionaries["north"]}, texts) == [
        ("north", False),
        ("north", True),
    ]
    assert predict_languages(spark, {}, texts) == [("und", True)] * 2


def test_fit_enforces_sample_size_and_language_limits(spark, odd_docs):
    assert (
        len(
            fit_dictionaries(odd_docs, sample_documents=2, excerpt_chars=10)[
                "en"
            ].decode()
        )
        <= 23
    )
    with pytest.raises(InputError, match="max_languages"):
        fit_dictionaries(
            make_documents_df(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_every_edge_case_row_gets_a_prediction(spark, odd_corpus):
    rows = collect_sorted_rows(
        plans.language_predictions(spark, odd_corpus), "doc_id", "held_out", "lang_pred"
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [doc_id for doc_id, _, lang in rows if lang != "en"] == [1, 2, 3]
    assert {held_out for doc_id, held_out, _ in rows if doc_id is None} == {False}


def test_empty_input(no_docs):
    assert (
        collect_sorted_rows(identify_languages(no_docs, fit_dictionaries(no_docs)))
        == []
    )
