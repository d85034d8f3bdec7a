"""Validate report queries on the test datasets against SQL, Python reference implementations or held-out labels."""

import hashlib
import math
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyflow.llm import queries, sql
from tallyflow.llm.tables import SCHEMAS
from tests.llm import test_simhash, test_substring_dedup
from tests.llm.support import sorted_rows, words


def read_parquet_rows(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
    ],
    ids=["archived_pages", "benchmark_overlap", "nearest_vectors"],
)
def test_reports_match_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{medium_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert sorted_rows(query(spark, medium_dir).collect()) == sorted_rows(
            conn.sql(statement).fetchall()
        )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0, 5, 0.92),
        (queries.quality_scores, "quality", 2, 4, 0.96),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, medium_dir, query, label, fold, folds, accuracy
):
    true_labels = dict(read_parquet_rows(medium_dir, "labels", "doc_id", label))
    predictions = query(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in predictions
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_license_mentions_count_every_base_phrase(spark, medium_dir):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    expected = []
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        doc_words = words(text)
        positions = range(len(doc_words))
        matches = {
            pos: label
            for label, phrase in phrases.items()
            for pos in positions
            if doc_words[pos : pos + len(phrase)] == phrase
        }
        first_pos = min(matches, default=None)
        last_pos = max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(matches),
                first_pos,
                last_pos,
                ",".join(sorted(set(matches.values()))),
            )
        )
    mentions = queries.license_mentions(spark, medium_dir).collect()
    assert sorted_rows(row[:6] for row in mentions) == sorted_rows(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in mentions
    )


def test_repeated_substrings_match_brute_force(spark, small_dir):
    deduped_rows = test_substring_dedup.brute_force_dedup(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in deduped_rows
    ]
    assert sorted_rows(
        queries.repeated_substrings(spark, small_dir).collect()
    ) == sorted_rows(expected)


def test_simhash_components_match_brute_force(spark, medium_dir):
    clusters = test_simhash.brute_force_clusters(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for component_id, members in clusters
        for doc_id, simhash in members
    ]
    assert sorted_rows(
        queries.simhash_components(spark, medium_dir).collect()
    ) == sorted_rows(expected)


def test_packing_uses_near_minimum_sequence_count(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert len({row.sequence_id for row in pieces}) <= math.ceil(
        1.01 * sum(row.length for row in pieces) / 1024
    )
