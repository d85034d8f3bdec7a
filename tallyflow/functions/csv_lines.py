"""Column expressions for parsing individual RFC 4180 CSV lines.

Spark's CSV reader requires one schema for all files and silently repairs malformed quoting. These
expressions support per-file headers and detect malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tallyflow.functions.text import full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_well_formed(line: Column) -> Column:
    """Check that every field either has no quotes or is fully quoted with embedded quotes doubled."""
    return ~line.contains('"') | full_match(line, f"{_FIELD}(?:,{_FIELD})*+")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the line is malformed."""
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed(line), quote_aware_split
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
