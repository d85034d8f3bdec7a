"""Compare the prefix-filtered join with a brute-force sliding window search. All texts are synthetic."""

import math
from fractions import Fraction

import pyarrow as pa
import pytest

from tallyflow.llm.decontamination import Decontaminator
from tests.llm.support import documents, sorted_rows, generate_text, table, words

QUESTION = generate_text(1, 30)
OTHER = generate_text(2, 13)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, OTHER),
    (3, "Two Words"),
    (4, "a b a b a b a"),
    (5, "É"),
]
BENCHMARK_ITEMS += [(6, None), (7, " ... "), (None, generate_text(3, 8))]
EDITED = " ".join(["changed", *OTHER.split()[1:]])
TEXTS = [
    QUESTION,
    QUESTION.upper().replace("É", "é").replace(" ", ",\n"),
    " ".join(QUESTION.split()[3:15]),
    f"{generate_text(4, 247)} {OTHER}",
    f"{OTHER} {generate_text(4, 248)}",
    f"{generate_text(5, 30_000)} {OTHER} {OTHER} two words",
    EDITED,
    "b a b a b a b",
    "a b " * 20,
    "two",
    "é É",
    generate_text(3, 8),
    None,
    "",
]
DOCS = [
    *enumerate(TEXTS),
    (0, QUESTION),
    (0, "another text"),
    (None, OTHER),
    (None, "clean"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_contamination(doc_id, text, settings):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text))
        for item_id, item_text in set(BENCHMARK_ITEMS)
        if words(item_text)
    ):
        window_size = min(len(item_words), settings.window_words or len(item_words))
        shingle_size = min(window_size, settings.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        candidate_starts = {
            pos - shift
            for pos, word in enumerate(doc_words)
            if word in item_words
            for shift in range(window_size)
        }
        for item_window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
        ):
            for start in candidate_starts & set(
                range(len(doc_words) - window_size + 1)
            ):
                doc_window = doc_words[start : start + window_size]
                n_shared = sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if n_shared >= math.ceil(settings.min_containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        0 < len(doc_words) <= 20 * len(matched_positions),
    )


@pytest.mark.parametrize(
    "settings",
    [
        Decontaminator(),
        Decontaminator(
            window_words=None, min_containment=Fraction(4, 5), filter_blocks=1
        ),
    ],
    ids=["exact windows", "near whole items behind a full filter"],
)
def test_overlap_matches_brute_force(spark, settings):
    actual = (
        settings.overlap(documents(spark, DOCS), benchmark(spark)).drop("key").collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        brute_force_contamination(*row, settings) for row in set(DOCS)
    )


def test_clean_preserves_uncontaminated_rows(spark):
    docs_df = documents(spark, DOCS)
    clean_df = Decontaminator().clean(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    expected = [
        row for row in DOCS if not brute_force_contamination(*row, Decontaminator())[-1]
    ]
    assert sorted_rows(row[:2] for row in clean_df.collect()) == sorted_rows(expected)


def test_empty_tables(spark):
    assert Decontaminator().overlap(documents(spark, []), benchmark(spark)).count() == 0
    overlap_df = Decontaminator().overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert sorted_rows(overlap_df.drop("key").collect()) == [(1, 2, 0, [], False)]
