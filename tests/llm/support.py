"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow as pa

from tallyflow.llm.text import WORD_PATTERN

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "score",
    "label",
    "fingerprint",
    "shard",
    "length",
    "rank",
    "digest",
    "segment",
)


def table(spark, rows, **column_types):
    """Create a DataFrame from ``rows`` in up to three partitions, with extra columns to expose name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def generate_text(seed, n_words, vocabulary=5000):
    """Generate text from synthetic words of two or more syllables, some with accented characters."""
    rng = random.Random(seed)
    syllables = ["ba", "ké", "lo", "mu", "ni", "or", "pa", "ri", "su", "te"]
    word_ids = (10 + rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def words(text):
    return re.findall(WORD_PATTERN, (text or "").translate(_ASCII_LOWER))


def sorted_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def get_executed_plan(rows):
    """Return the final physical plan of the DataFrame ``rows``, which must already have been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
