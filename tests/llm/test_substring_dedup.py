"""Compare suffix array merging with sorting, and substring deduplication with brute force. All texts are synthetic."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.bwt import merge_suffix_arrays
from tallyflow.llm.substring_dedup import SubstringDeduplicator, shard_number
from tests.llm.support import documents, get_executed_plan, sorted_rows, generate_text

SHARD = st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=30)


def corpus():
    rng = random.Random(0)
    passages = [generate_text(seed, 8 + 6 * seed) for seed in range(8)]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(rng.random(), 9)]) for _ in range(4)
        )
        for _ in range(80)
    ]
    window = "".join(rng.choices("abcdef", k=50))
    long_text = generate_text(99, 25_000)
    texts += [
        window[:25],
        window[25:],
        f"<{window}>",
        f"({window})",
        f"[{window[1:]}]",
        window * 2,
        generate_text(50, 30) * 2,
    ]
    texts += [
        long_text,
        f"{long_text[:9000]}!{long_text[9001:20_000]}",
        "z" * 5000,
        "z" * 3000,
        "ab" * 900,
        "ba" * 40,
        None,
        "",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[3],
        (-99, generate_text(51, 30)),
        (-99, generate_text(51, 31)),
        (None, passages[7]),
        (None, None),
    ]


def brute_force_dedup(rows, width=50):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def collect_dedup_results(deduped_df):
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in deduped_df.collect()
    )


@given(st.lists(SHARD, min_size=1, max_size=4), st.integers(1, 20))
def test_merge_suffix_arrays_matches_full_sort(shards, depth):
    prefixes = [
        bytes(shard * (depth + 1))[start : start + depth]
        for shard in shards
        for start in range(len(shard))
    ]
    suffixes, lcp = merge_suffix_arrays(
        [np.array(shard, np.uint8) for shard in shards], depth
    )
    merged = [prefixes[suffix] for suffix in suffixes]
    assert sorted(suffixes) == list(range(len(prefixes))) and merged == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDeduplicator(),
        SubstringDeduplicator(shard_bytes=8000, home_bytes=400),
        SubstringDeduplicator(min_bytes=11),
    ],
    ids=["default", "small shards and crowded homes", "short windows"],
)
def test_dedup_matches_brute_force(spark, settings):
    rows = corpus()
    deduped_df = settings.apply(documents(spark, rows))
    assert collect_dedup_results(deduped_df) == sorted_rows(
        brute_force_dedup(rows, settings.min_bytes)
    )
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(shard[^)]*\), REPARTITION",
                get_executed_plan(deduped_df),
            )
        )
        == 1
    )
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(home#\w+, text.*\n.*Partial",
                get_executed_plan(deduped_df),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "home_bytes", [400, 2**21], ids=["crowded homes", "merged homes"]
)
def test_skewed_doc_id_is_distributed_across_shards(spark, home_bytes):
    earlier_text = generate_text(1, 20)
    repeated_text = generate_text(2, 20)
    rows = [
        (1, earlier_text),
        (9, repeated_text),
        *[
            (5, f"{repeated_text} {generate_text(seed % 30, 12)} {earlier_text}")
            for seed in range(120)
        ],
    ]
    docs_df = documents(spark, rows)
    assert (
        max(
            row["count"]
            for row in docs_df.select(shard_number(8).alias("no"))
            .groupBy("no")
            .count()
            .collect()
        )
        < 40
    )
    assert collect_dedup_results(
        SubstringDeduplicator(home_bytes=home_bytes).apply(docs_df)
    ) == sorted_rows(brute_force_dedup(rows))


def test_finds_duplicates_across_slices_of_large_shard(spark):
    long_text = generate_text(7, 70_000)
    rows = [
        (1, long_text),
        (2, f"{generate_text(8, 900)} {long_text[:300_000]}!{long_text[300_001:]}"),
    ]
    assert len(long_text.encode()) > 2**19
    assert collect_dedup_results(
        SubstringDeduplicator().apply(documents(spark, rows))
    ) == sorted_rows(brute_force_dedup(rows))


def test_spans_can_expand_to_character_boundaries(spark):
    shared_text = "0123456789" * 5
    docs_df = documents(spark, [(1, f"é{shared_text}é"), (2, f"a©{shared_text}èb")])
    row = (
        SubstringDeduplicator(whole_characters=True)
        .apply(docs_df, carry=["shard"])
        .filter("doc_id = 2")
        .first()
    )
    assert (row.kept, row.carried.shard) == (b"ab", "extra")


def test_empty_input_returns_no_rows(spark):
    assert SubstringDeduplicator().apply(documents(spark, [])).count() == 0
