"""Detect license statements in texts with prioritized regex rules, using only DataFrame expressions.

A single pass over a text's words finds its keywords, and only rules whose keywords are all present
evaluate their regular expressions. Rules are passed as data, so the query plan does not grow with the
number of rules. Only detections are shuffled, never texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    forall,
    from_json,
    inline_outer,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyflow.llm.documents import document_key
from tallyflow.llm.license_rules import CONFIDENCE, RULES, Priority, Rule
from tallyflow.llm.text import extract_words

# This character never appears in a word, so it can safely delimit matches.
_MATCH_DELIMITER = "~"
_RULES_TYPE = "array<struct<number int, priority int, label string, confidence double, keywords array<string>, pattern string>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    A detection spans the words from ``start`` to ``end`` (exclusive), and ``rule`` is its index in ``rules``.
    It is ``suppressed`` if it overlaps a higher-priority detection or is contained in one of equal priority;
    for identical spans, rule order breaks the tie. ``labels`` are the sorted labels of unsuppressed
    detections other than denials, and ``score`` is their highest confidence, or 0 if there are none.

    Null and empty texts have no words. Duplicate rows count as one document, while distinct texts with
    the same or a null id are separate documents.
    """
    detections = _with_overlap_suppression(_find_detections(docs, rules))
    detection = struct(
        "start", "end", col("number").alias("rule"), "label", "priority", "suppressed"
    )
    is_accepted = col("is_match") & ~col("suppressed") & (col("confidence") > 0)
    aggregated = detections.groupBy("key", "n_words").agg(
        sort_array(collect_list(when(col("is_match"), detection))).alias("detections"),
        sort_array(collect_set(when(is_accepted, col("label")))).alias("labels"),
        F.max(when(is_accepted, col("confidence")).otherwise(0.0)).alias("score"),
    )
    return aggregated.select(
        "key", "key.doc_id", "n_words", "detections", "labels", "score"
    )


def _find_detections(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match with its word span, or a placeholder row for a document with no matches."""
    keywords = split(
        lit(
            " ".join(sorted({word for rule in rules for word in rule.keywords.split()}))
        ),
        " ",
    )
    texts = docs.select(document_key(), extract_words().alias("words")).select(
        "key",
        size("words").cast("bigint").alias("n_words"),
        _bind_once(
            array_intersect(keywords, "words"),
            lambda doc_keywords: _filter_rules_by_keywords(rules, doc_keywords),
        ).alias("rules"),
        concat(lit(" "), array_join("words", " "), lit(" ")).alias("spaced"),
    )
    results = _bind_once(
        col("spaced"),
        lambda text: transform("rules", lambda rule: _apply_rule(rule, text)),
    )
    matched = texts.select(
        "key",
        "n_words",
        F.filter(results, lambda result: size(result["pieces"]) > 1).alias("runs"),
    )

    per_rule = (
        matched.select("key", "n_words", inline_outer("runs"))
        .distinct()
        .repartition("key")
    )
    segments = per_rule.select(
        "*", posexplode_outer("pieces").alias("place", "size")
    ).drop("pieces")
    end = F.sum("size").over(Window.partitionBy("key", "number").orderBy("place"))
    spans = segments.withColumns(
        {"start": end - col("size"), "end": end, "is_match": col("place") % 2 == 1}
    )
    return spans.filter("is_match OR place IS NULL")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _filter_rules_by_keywords(rules: Sequence[Rule], doc_keywords: Column) -> Column:
    """Return the rules whose keywords all appear in ``doc_keywords``."""
    rule_records = [
        {
            **rule._asdict(),
            "number": index,
            "confidence": CONFIDENCE[rule.priority],
            "keywords": rule.keywords.split(),
        }
        for index, rule in enumerate(rules)
    ]
    rule_array = from_json(lit(json.dumps(rule_records)), _RULES_TYPE)
    return F.filter(
        rule_array,
        lambda rule: forall(
            rule["keywords"], lambda word: array_contains(doc_keywords, word)
        ),
    )


def _apply_rule(rule: Column, padded_text: Column) -> Column:
    """Return the rule's metadata and ``pieces``, the word counts of alternating unmatched and matched segments."""
    pattern = concat(lit(" (?:"), rule["pattern"], lit(")(?= )"))
    segments = split(
        regexp_replace(
            padded_text, pattern, lit(f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}")
        ),
        _MATCH_DELIMITER,
    )
    word_counts = transform(segments, lambda segment: size(split(segment, " ")) - 1)
    fields = (
        rule[name].alias(name) for name in ("number", "priority", "label", "confidence")
    )
    return struct(*fields, word_counts.alias("pieces"))


def _with_overlap_suppression(detections: DataFrame) -> DataFrame:
    """Add the ``suppressed`` flag, using running min/max windows in both directions to avoid a self-join."""
    sort_keys = ("start", -col("end"), "number")
    doc_window = Window.partitionBy("key")
    preceding = doc_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = doc_window.orderBy(*map(desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    priority = col("priority")
    start = col("start")
    end = col("end")

    def is_suppressed(level: int) -> Column:
        is_contained = F.max(when(priority == level, end)).over(preceding) >= end
        overlaps_preceding = F.max(when(priority > level, end)).over(preceding) > start
        overlaps_following = F.min(when(priority > level, start)).over(following) < end
        return when(
            priority == level, is_contained | overlaps_preceding | overlaps_following
        )

    suppression_flags = (is_suppressed(level.value) for level in Priority)
    return detections.withColumn("suppressed", coalesce(*suppression_flags, lit(False)))
