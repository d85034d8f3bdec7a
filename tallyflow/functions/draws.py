"""Deterministic pseudorandom values derived from a seed, a salt and a row's keys.

Values depend on nothing else, so they are stable across row ordering, partitioning and task
retries. Different salts produce independent values for the same keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    get,
    isnull,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tallyflow.vocabulary import DEFAULT_SEED

PORTABLE_RANGE = 2**32
_FRACTION_BITS = 53


def keyed_hash(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a salted 64-bit hash of the keys. ``xxhash64`` skips nulls, so each key is hashed with a null flag."""
    hash_inputs = [column for key in keys for column in (isnull(key), key)]
    return xxhash64(lit(f"{seed}|{salt}"), *hash_inputs)


def uniform(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return (
        shiftrightunsigned(keyed_hash(keys, salt, seed), 64 - _FRACTION_BITS)
        * 2.0**-_FRACTION_BITS
    )


def uniform_int(
    low: int, high: int, keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    if high < low:
        raise ValueError(f"There is no number from {low} to {high}")
    return (pmod(keyed_hash(keys, salt, seed), lit(high - low + 1)) + low).cast("int")


def random_choice(
    values: Sequence, keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Select one of ``values`` with equal probability."""
    return get(lit(list(values)), uniform_int(0, len(values) - 1, keys, salt, seed))


def weighted_index(probabilities: Sequence[float], uniform_column: str) -> Column:
    """Map ``uniform_column`` to a zero-based index distributed according to ``probabilities``."""
    cumulative, when_clauses = 0.0, []
    for index, probability in enumerate(probabilities):
        cumulative += probability
        when_clauses.append(f"WHEN {uniform_column} < {cumulative!r}D THEN {index}")
    return expr(f"CASE {' '.join(when_clauses)} ELSE {len(probabilities) - 1} END")


def portable_draw(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom integer in [0, 2**32) that any system with MD5 can reproduce.

    The value is the first eight hex digits of the MD5 of the seed, salt and keys joined by ``|``, with
    null keys encoded as ``<null>``. Use string or integer keys, as systems format other types differently.
    """
    return conv(substring(_portable_digest(keys, salt, seed), 1, 8), 16, 10).cast(
        "bigint"
    )


def in_portable_sample(
    fraction: float, keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Check whether ``portable_draw`` is below ``floor(fraction * 2**32)`` by comparing the hex digest directly."""
    threshold = math.floor(validate_probability(fraction) * PORTABLE_RANGE)
    return (
        lit(True)
        if threshold == PORTABLE_RANGE
        else _portable_digest(keys, salt, seed) < f"{threshold:08x}"
    )


def validate_probability(probability: float) -> float:
    """Return ``probability``, or raise ``ValueError`` if it is outside [0, 1]."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A chance lies between 0 and 1, which {probability} does not")
    return probability


def _portable_digest(keys: Sequence[str], salt: str, seed: int) -> Column:
    key_strings = [coalesce(col(key).cast("string"), lit("<null>")) for key in keys]
    return md5(concat_ws("|", lit(f"{seed}|{salt}"), *key_strings))
