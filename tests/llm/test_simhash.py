import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from haulcast.llm import plans, simhash
from haulcast.llm.components import find_component_roots
from haulcast.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_near_duplicates,
)
from haulcast.session import create_small_dataframe
from tests.llm.support import make_documents_df, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def compute_reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def brute_force_components(fingerprints):
    """Map each fingerprint to its connected component by comparing all pairs."""
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= 4 and components[
            left
        ] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
def test_job_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_sorted_rows(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = brute_force_components(fp for _, fp in fingerprints)
    expected = [
        (
            doc_id,
            f"{doc_fp:016x}",
            min(
                (
                    i
                    for i, fp in fingerprints
                    if fp in components[doc_fp] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, doc_fp in fingerprints
    ]
    assert_same_rows(
        collect_sorted_rows(plans.near_duplicate_groups(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("max_bucket", "chance_size"), [(4096, 64), (20, 64), (20, 0.001)]
)
def test_oversized_buckets_and_extra_blocks_preserve_components(
    spark, monkeypatch, max_bucket, chance_size
):
    monkeypatch.setattr(simhash, "_CHANCE_BUCKET_SIZE", chance_size)
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_fps = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    edges_df = simhash._build_similarity_edges(
        create_small_dataframe(
            spark, [(fp,) for fp in signed_fps], "fingerprint bigint"
        ),
        4,
        max_bucket,
    )
    expected = [
        (fp, min(members))
        for fp, members in brute_force_components(signed_fps).items()
        if fp != min(members)
    ]
    assert collect_sorted_rows(find_component_roots(edges_df)) == expected


@pytest.mark.parametrize(
    ("free_bits", "max_bucket"), [((0, 1, 2, 63), 2), (tuple(range(7, 64, 7)), 64)]
)
def test_splits_dense_cluster_until_buckets_fit_size_limit(
    spark, monkeypatch, free_bits, max_bucket
):
    def verify_spy(members, max_distance):
        bucket_sizes.extend(
            size
            for (size,) in collect_sorted_rows(
                members.groupBy("mask", "masked").count(), "count"
            )
        )
        return original_verify(members, max_distance)

    bucket_sizes = []
    original_verify = simhash._verified
    monkeypatch.setattr(simhash, "_verified", verify_spy)
    flip_masks = [
        sum(bit_values) for bit_values in product(*((0, 1 << bit) for bit in free_bits))
    ]
    fingerprints = [
        centre ^ flip_mask for centre in (0, 0b11111 << 8) for flip_mask in flip_masks
    ]
    signed_fps = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    edges_df = simhash._build_similarity_edges(
        create_small_dataframe(
            spark, [(fp,) for fp in signed_fps], "fingerprint bigint"
        ),
        4,
        max_bucket,
    )
    expected = [
        (fp, min(members))
        for fp, members in brute_force_components(signed_fps).items()
        if fp != min(members)
    ]
    assert collect_sorted_rows(find_component_roots(edges_df)) == expected
    assert len({root for _, root in expected}) == 2 and max(bucket_sizes) <= max_bucket


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 5), (10**7, 15), (10**10, 35), (10**11, 70)]
)
def test_at_least_one_mask_excludes_any_four_flipped_bits(n_fingerprints, n_masks):
    masks = build_block_masks(n_fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(-100, 100), 200)
    edges_df = create_small_dataframe(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "high bigint, low bigint",
    )
    assert collect_sorted_rows(find_component_roots(edges_df)) == [
        (node, -100) for node in range(-99, 100)
    ]


def test_drop_near_duplicates_keeps_first_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (3, text),
        *[(2, text.upper() + " more")] * 2,
        (None, text),
        (9, generate_text(2, 50)),
        (9, None),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    ) == [rows[1], rows[5], rows[4]]


def test_empty_input(no_docs):
    assert collect_sorted_rows(find_near_duplicates(no_docs)) == []
