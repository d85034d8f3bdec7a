"""Compare the license scan with brute-force rule matching and pairwise overlap resolution. Notices are synthetic."""

import random
import re

import pytest

from tallyflow.llm.license_rules import RULES
from tallyflow.llm.licenses import scan_licenses
from tests.llm.support import (
    documents,
    get_executed_plan,
    sorted_rows,
    generate_text,
    words,
)

NOTICES = {
    "Released under the MIT\nLicense.": ["mit"],
    "Do not submit license plates; permit licenses vary.": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    " * GNU Lesser General Public\n * License": ["lgpl"],
    "GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Copyright (c) 2020 Someone. All rights reserved.": ["copyright", "proprietary"],
    "This is not released under the MIT License but under the ISC license.": ["isc"],
}


def generate_matching_text(pattern, rng):
    """Generate random text matching ``pattern``. Supports only the regex syntax used by the rules."""
    text = (
        re.sub(r"\( \[\^ \]\+\)\{0,\d+\}\?", "( gap)?", pattern)
        .replace("[0-9]{2}", "24")
        .replace("[1-4]", "4")
    )
    text = re.sub(r"\[(.+?)\]", lambda match: rng.choice(match[1]), text)
    text = "(" + re.sub(r"([^)])\?", r"(\1)?", text) + ")"
    while "(" in text:
        text = re.sub(
            r"\(([^()]*)\)(\??)",
            lambda match: rng.choice(match[1].split("|") + [""] * len(match[2])),
            text,
        )
    return text


def brute_force_license_matches(text):
    normalized_text = f" {' '.join(words(text))} "
    detections = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text):
            start = normalized_text.count(" ", 0, match.start())
            detections.append(
                (
                    start,
                    start + match[0].count(" "),
                    rule_index,
                    rule.label,
                    int(rule.priority),
                )
            )

    def suppresses(other, current):
        if other[4] != current[4]:
            return (
                other[4] > current[4]
                and other[0] < current[1]
                and current[0] < other[1]
            )
        return (
            other[0] <= current[0]
            and current[1] <= other[1]
            and (other[:2] != current[:2] or other[2] < current[2])
        )

    return sorted(
        (*current, any(suppresses(other, current) for other in detections))
        for current in detections
    )


@pytest.fixture(scope="module")
def scanned(spark):
    rng = random.Random(0)
    matching_texts = [generate_matching_text(rule.pattern, rng) for rule in RULES]
    combined_texts = [" ".join(rng.sample(matching_texts, 12)) for _ in range(30)]
    texts = [
        *NOTICES,
        *matching_texts,
        *combined_texts,
        f"{generate_text(1, 30_000)} {'MIT license ' * 200}",
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "gplv3"),
        (None, "apache license"),
        (None, None),
    ]
    result_df = scan_licenses(documents(spark, rows))
    return rows, result_df.collect(), get_executed_plan(result_df)


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    assert len(RULES) > 250
    for rule in RULES:
        for text in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert re.fullmatch(rule.pattern, text) and text.split() == words(text)
            assert set(rule.keywords.split()) <= set(text.split()), rule


def test_detections_match_brute_force(scanned):
    input_rows, result_rows, _ = scanned
    expected = [
        (doc_id, len(words(text)), brute_force_license_matches(text))
        for doc_id, text in set(input_rows)
    ]
    detections = [
        (row.doc_id, row.n_words, list(map(tuple, row.detections)))
        for row in result_rows
    ]
    assert sorted_rows(detections) == sorted_rows(expected)


def test_selects_most_specific_label(scanned):
    labels = [(row.doc_id, row.labels) for row in scanned[1]]
    assert [pair for pair in enumerate(NOTICES.values()) if pair not in labels] == []
    assert all(
        (row.score > 0) == bool(row.labels) and row.score <= 1 for row in scanned[1]
    )


def test_plan_has_two_shuffles_and_no_python_udfs_or_joins(scanned):
    assert scanned[2].count("Exchange") == 2 and not re.search(
        "Python|Pandas|Arrow|Join", scanned[2]
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
