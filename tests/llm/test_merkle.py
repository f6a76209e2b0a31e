"""Compare manifests with reference Merkle trees built level by level in memory. The tampered texts are synthetic."""

import hashlib
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from haulcast.llm import merkle, plans
from haulcast.llm.merkle import (
    LEAF_FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
    build_inclusion_proofs,
    verify_corpus,
)
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(fields):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_reference_tree(nodes, fanout):
    """Return the root and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fanout
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        nodes = [
            sha256(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], proofs


def brute_force_proofs(docs, fanout):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            hash_leaf(row[:5]),
        )

    rows = sorted(
        collect_sorted_rows(docs, *LEAF_FIELDS, "received_text"), key=sort_key
    )
    source_groups = [list(group) for _, group in groupby(rows, lambda row: row[1])]
    subtrees = [
        build_reference_tree([hash_leaf(row[:5]) for row in group], fanout)
        for group in source_groups
    ]
    root, upper_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    for group, (subroot, proofs), upper_proof in zip(
        source_groups, subtrees, upper_proofs
    ):
        for row, proof in zip(group, proofs):
            digest = hash_leaf((*row[:4], row[5]))
            for left, right in proof + upper_proof:
                digest = sha256(left, digest, right)
            yield row[0], hash_leaf(row[:5]), subroot, root, sha256(
                *map("".join, proof + upper_proof)
            ), digest, digest == root


def with_tampered_text(docs):
    received_text = F.expr("if(doc_id % 2 = 0, replace(text, ' '), text)")
    return docs.withColumns(
        {"n_chars": F.length("text").cast("long"), "received_text": received_text}
    )


def test_audit_matches_brute_force_without_python_udfs(spark, sample):
    docs = with_tampered_text(plans.read_table(spark, sample, "documents"))
    audit_df = plans.manifest_audit(docs)
    assert not re.search("Python|NestedLoop|Cartesian", get_executed_plan(audit_df))
    assert_same_rows(
        [tuple(row) for row in audit_df.collect()],
        expected := list(brute_force_proofs(docs, 3)),
    )
    assert {verified for *_, verified in expected} == {True, False}


def test_audit_handles_edge_case_rows(odd_docs):
    docs = with_tampered_text(odd_docs).withColumns(
        {name: F.lit(1) for name in ("entry", "serial", "leaf", "path", "level")}
    )
    assert_same_rows(
        collect_sorted_rows(plans.manifest_audit(docs)),
        list(brute_force_proofs(docs, 3)),
    )


def test_multi_shuffle_trees_of_varying_sizes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(merkle, "_NODES_PER_PACK", 4)
    docs = with_tampered_text(
        make_documents_df(
            spark,
            [
                (i, "a b", None, str(n))
                for n in (1, 2, 3, 4, 5, 16, 17)
                for i in range(n)
            ],
        )
    )
    assert_same_rows(
        collect_sorted_rows(plans.manifest_audit(docs, fanout=2)),
        list(brute_force_proofs(docs, 2)),
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_input_and_single_leaf(spark, rows):
    leaf = sha256("-----")
    expected = [(None, leaf, leaf, leaf, sha256(), leaf, True)][: len(rows)]
    assert (
        collect_sorted_rows(
            plans.manifest_audit(with_tampered_text(make_documents_df(spark, rows)))
        )
        == expected
    )


def test_saved_manifest_deduplicates_subtrees_and_serves_individual_proofs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merkle, "_NODES_PER_PACK", 3)
    docs = make_documents_df(spark, [(1, "same")] * 18 + [(2, "other")])
    build_manifest(docs, fields=["doc_id", "text"]).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    assert collect_sorted_rows(manifest.packs.filter("size(records) > 0"), "level") == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
    ]

    requests_df = manifest.leaves.filter("entry.doc_id = 2").withColumn(
        "rank", F.explode(F.lit([18, 18, 19, 99, -1]))
    )
    proofs_df = build_inclusion_proofs(manifest, requests_df).select(
        "doc_id", "leaf", compute_root_from_proof("leaf", "proof") == F.col("root")
    )
    assert collect_sorted_rows(proofs_df) == [(2, sha256("1:2", "5:other"), True)]


def test_verifies_corpus_copy_against_published_root(spark):
    manifest = build_manifest(
        with_tampered_text(
            make_documents_df(
                spark, [(None, None), (1, "a"), (2, "b"), (3, "c"), (4, "d")]
            )
        )
    )
    copy_df = with_tampered_text(
        make_documents_df(
            spark, [(None, None), (1, "a"), (2, "B"), (4, "d"), (4, "d"), (5, "e")]
        )
    )
    assert collect_sorted_rows(
        verify_corpus(manifest, copy_df, manifest.root.first().digest.hex())
    ) == [
        (None, 1, 1, 1, "verified"),
        (1, 1, 1, 1, "verified"),
        (2, 1, 1, 0, "altered"),
        (3, 1, 0, 0, "missing"),
        (4, 1, 2, 1, "added"),
        (5, 0, 1, 0, "added"),
    ]
    assert set(
        collect_sorted_rows(
            verify_corpus(manifest, copy_df, sha256("another root")), "status"
        )
    ) == {("added",)}
