"""Tests for encoder caching on workers and the session's Arrow batch size."""

import time
import weakref

from tallyflow.llm.memory import BATCH_BYTES_SETTING, configure_arrow_batch_size
from tallyflow.llm.packing import resolve_tokenizer_path
from tallyflow.llm.substring_dedup import SubstringDeduplicator
from tallyflow.llm.tokens import shared_encoder
from tallyflow.session import overridden
from tests.llm.support import documents, sorted_rows
from tests.llm.test_substring_dedup import (
    brute_force_dedup,
    corpus,
    collect_dedup_results,
)


def test_encoder_is_reused_across_tasks_and_evicted_when_idle():
    tokenizer_json = resolve_tokenizer_path("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    with shared_encoder(tokenizer_json) as encoder:
        encoder_ref = weakref.ref(encoder)
    with shared_encoder(tokenizer_json, idle_seconds=0.01) as encoder:
        assert encoder is encoder_ref()
    del encoder
    deadline = time.monotonic() + 2
    while encoder_ref() and time.monotonic() < deadline:
        time.sleep(0.01)
    assert encoder_ref() is None


def test_reduces_arrow_batch_size_unless_explicitly_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_SETTING, "32m")
    for session in (default_session, tuned_session):
        configure_arrow_batch_size(session)
    assert [
        session.conf.get(BATCH_BYTES_SETTING)
        for session in (default_session, tuned_session)
    ] == ["4m", "32m"]


def test_dedup_handles_shard_split_across_batches(spark):
    with overridden(spark, {BATCH_BYTES_SETTING: "1k"}):
        assert collect_dedup_results(
            SubstringDeduplicator().apply(documents(spark, corpus()))
        ) == sorted_rows(brute_force_dedup(corpus()))
