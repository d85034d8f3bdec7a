"""Compare SimHash fingerprints, tree search and clustering with brute-force references. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tallyflow.llm.vantage_tree import VantageTree
from tests.llm.support import documents, sorted_rows, generate_text


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def corpus():
    """Generate chains of near-duplicates with dissimilar endpoints, plus exact duplicates and edge-case rows."""
    rng, texts = random.Random(0), []
    for seed in range(6):
        words = generate_text(seed, 500).split()
        for _ in range(60):
            words[rng.randrange(500)] = "edit"
            texts.append(" ".join(words))
    texts += [generate_text(7, 40)] * 200 + [
        None,
        "",
        " \n",
        "one",
        "One",
        generate_text(8, 70_000),
    ]
    rows = list(zip(rng.sample(range(-100, 5000), len(texts)), texts))
    return [
        *rows,
        (-200, "twice"),
        (-200, "twice"),
        (-200, "other"),
        (None, "one"),
        (None, "no id"),
        (None, "No id"),
    ]


def brute_force_clusters(rows):
    fingerprints = [fingerprint((text or "").encode()) for _, text in rows]
    clusters = []
    for simhash in set(fingerprints):
        neighbors = [
            cluster
            for cluster in clusters
            if any((simhash ^ other).bit_count() <= 2 for other in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in neighbors] + [
            {simhash}.union(*neighbors)
        ]
    cluster_members = [
        [
            (doc_id, simhash)
            for (doc_id, _), simhash in zip(rows, fingerprints)
            if simhash in cluster
        ]
        for cluster in clusters
    ]
    return [
        (
            min((doc_id for doc_id, _ in members if doc_id is not None), default=None),
            members,
        )
        for members in cluster_members
    ]


@given(st.text("abAÉé \t\x0b\x1c\xa0", max_size=30))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_tree_radius_search_matches_brute_force(reach):
    rng = np.random.default_rng(reach)
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 14, (2000, 3), np.uint64) * np.uint64(4), axis=1
    )
    points = np.unique(
        rng.integers(0, 2**64, 100, np.uint64)[rng.integers(100, size=2000)]
        ^ flip_masks
    )
    tree = VantageTree(points, reach, leaf_size=8)
    actual_pairs = {
        frozenset(pair)
        for pairs in tree.pairs(points, tree.homes(points))
        for pair in pairs.T.tolist()
    }
    expected_indices = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= reach, 1)
    )
    assert actual_pairs == set(map(frozenset, points[expected_indices].tolist()))
    visit_counts = [
        len(indices) for _, indices in tree.leaves_in_reach(points, tree.homes(points))
    ]
    assert sum(visit_counts) < 0.25 * len(visit_counts) * len(points)


@pytest.mark.parametrize("shard_size", [None, 12])
def test_clusters_match_brute_force(spark, shard_size):
    rows = corpus()
    cluster_rows = near_duplicate_groups(
        documents(spark, rows), shard_size=shard_size
    ).collect()
    expected = [
        (*member, component_id)
        for component_id, members in brute_force_clusters(rows)
        for member in members
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in cluster_rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, corpus())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(row[:1] for row in deduped_df.collect()) == sorted_rows(
        cluster[:1] for cluster in brute_force_clusters(corpus())
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
