"""Word tokenization. A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = re.compile(WORD_PATTERN)
_LOWERED_OR_SPACE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in bytes(range(256)).lower()
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def extract_words(text: Column | str = "text") -> Column:
    """Tokenize the text into an array of words. Null text produces an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def split_words(text: bytes) -> list[bytes]:
    """Split the text into the same words as :func:`extract_words`, for use in Python workers."""
    return text.translate(_LOWERED_OR_SPACE).split()


def word_spans(text: bytes) -> list[tuple[int, int]]:
    """Return the start and end code point offsets of each word."""
    return [word.span() for word in _WORD.finditer(text.lower().decode())]
