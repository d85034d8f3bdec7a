"""Compare bin packing with exhaustive search, and pieces with the reference tokenizer. All texts are synthetic."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tallyflow.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tallyflow.llm.tokens import Encoder
from tests.llm.support import documents, sorted_rows, generate_text

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "a",
    "The",
    "'s",
    "'",
    "9",
    ".",
    ",!",
    "é",
    "😀",
    "<|endoftext|>",
]
FRAGMENTS += ["×", "ß", "д", "\x85", "\u0301", "%#"]


@cache
def both_encoders(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    free_capacities = (*rooms, capacity)
    next_states = (
        rooms[:i] + (free - sizes[0],) + rooms[i + 1 :]
        for i, free in enumerate(free_capacities)
        if free >= sizes[0]
    )
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(state))) for state in next_states
    )


def expand_bin_patterns(patterns):
    return [
        list(Counter(dict(contents)).elements())
        for contents, n_bins in patterns
        for _ in range(n_bins)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(6, 22) | st.integers(1, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(sizes), 30)
    remaining_sizes = tuple(Counter(remaining_counts).elements())
    assert sorted(
        sum(expand_bin_patterns(fixed_patterns), list(remaining_sizes))
    ) == sorted(sizes) and all(
        sum(items) <= 30 for items in expand_bin_patterns(fixed_patterns)
    )
    assert len(expand_bin_patterns(fixed_patterns)) + fewest_bins(
        remaining_sizes, 30
    ) == fewest_bins(tuple(sizes), 30)


@given(st.lists(st.integers(1, 12), max_size=60))
def test_batched_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 12), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(sizes), 12)))
    ) == sorted(loads)


def test_reduction_selects_dominant_triple():
    fixed_patterns, _ = reduce_by_dominance(Counter([50, 26, 24, 23]), 100)
    assert expand_bin_patterns(fixed_patterns)[0] == [50, 26, 24]


def test_plan_size_is_bounded_for_large_item_counts():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 1024).tolist(), 1)
    )
    plan = plan_bins(histogram, 1024)
    assert len(plan) < 4 * 1024
    assert sum(
        n_bins * n_items for contents, n_bins in plan for _, n_items in contents
    ) == sum(histogram.values())


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = both_encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 37)) for doc_id in range(300)]
    rows += [
        (300, None),
        (None, "no id"),
        rows[30],
        (301, " a" * 63),
        (302, " a" * 127),
        (303, generate_text(1, 20_000)),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [
            *both_encoders(BYTE_BPE)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        for piece_index, end in enumerate(
            range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)
        ):
            piece = token_ids[max(end - 64, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece),
                    len(piece),
                    zlib.crc32(np.array(piece, "<u4")),
                    piece,
                )
            )

    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(BYTE_BPE), 64, 2
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted_rows(row[:6] for row in pieces) == sorted_rows(expected)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in pieces
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= math.ceil(1.01 * sum(row.length for row in pieces) / 64)


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), resolve_tokenizer_path(BYTE_BPE), 64, 2
            ),
            64,
        ).count()
        == 0
    )
