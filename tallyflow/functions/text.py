"""Strict parsing and validation of string columns. Parsers return null for invalid input instead of raising."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lower, octet_length, trim, when

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(text: Column) -> Column:
    """Parse 1 to 9 ASCII digits as an ``int``, ignoring leading and trailing spaces."""
    # Fast path: nearly all dose counts are a single digit, and this check is much cheaper than a regex match.
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(
        is_single_digit | full_match(text, " *+[0-9]{1,9} *+"), text.try_cast("int")
    )


def parse_long(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a ``bigint``. No other characters are allowed."""
    return when(full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def calendar_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(full_match(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(
        full_match(text, f"{_DATE} {_TIME_OF_DAY}"), text.try_cast("timestamp_ntz")
    )


def fold(text: Column | str) -> Column:
    """Normalize text by trimming spaces and lowercasing, so that variants of a name compare equal."""
    return lower(trim(text))


def all_non_empty(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null and non-empty, as required for keys."""
    conditions = (
        isnotnull(name) & (col(name).cast("string") != "") for name in columns
    )
    return reduce(operator.and_, conditions)


def null_if_not_in(column: str, allowed: Sequence[str]) -> Column:
    """Return the column's value if it is in ``allowed``, otherwise null."""
    value = col(column)
    return when(value.isin(*allowed), value)


def threshold_label(
    value: Column, threshold: float, above_label: str, default_label: str
) -> Column:
    """Return ``above_label`` if ``value`` exceeds ``threshold``, otherwise ``default_label`` (including for null)."""
    return when(value > threshold, above_label).otherwise(default_label)
