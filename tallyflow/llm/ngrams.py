"""Extract hashed binary n-gram features from the tokens and token shapes of texts.

A token is a case-sensitive run of word bytes, punctuation or line feeds. A word's shape encodes only
the class of its first and last bytes and whether it repeats the previous token, so that all-caps text,
navigation menus and repeated words produce similar features across languages.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tallyflow.llm.batches import flatten_texts, run_bounds, slice_texts

FEATURE_BITS = 20
FEATURE_COUNT = 2**FEATURE_BITS
TOKEN_ORDER, SHAPE_ORDER = 2, 4

# Limits the texts per slice so that a text index and a feature index can be packed into 32 bits.
_SLICE_BYTES = 2**17
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE, _LINE_FEED, _PUNCTUATION, _WORD = range(4)


def _build_byte_table(default: int, overrides: dict[str, int]) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for characters, value in overrides.items():
        table[list(characters.encode())] = value
    return table


_CHAR_CLASS_TABLE = _build_byte_table(
    _WORD,
    {string.whitespace: _SPACE, "\n": _LINE_FEED, string.punctuation: _PUNCTUATION},
)
_CHAR_CASE_TABLE = _build_byte_table(0, {string.ascii_uppercase: 1, string.digits: 2})


def ngram_indicators(texts: pa.Array) -> pa.Array:
    """Return the sorted indices of the features present in each non-null text."""
    chunks = [
        _extract_slice_features(*flatten_texts(texts[text_slice]))
        for text_slice in slice_texts(texts, _SLICE_BYTES)
    ]
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _extract_slice_features(data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    starts, token_hashes, shape_hashes = _tokenize(data, offsets)
    text_keys = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    token_text_keys = np.repeat(
        text_keys[:-1], np.diff(np.searchsorted(starts, offsets))
    )
    keys = []
    for hashes, order in ((token_hashes, TOKEN_ORDER), (shape_hashes, SHAPE_ORDER)):
        ngrams = np.full(len(hashes) + 1, order, np.uint32)
        for shift in range(order):
            ngrams = _mix_hashes(ngrams[:-1] + hashes[shift:])
            start_text_keys = token_text_keys[: len(ngrams)]
            keys.append(
                (start_text_keys | ngrams >> (32 - FEATURE_BITS))[
                    start_text_keys == token_text_keys[shift:]
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_bounds(keys)[:-1]]
    features = (keys % FEATURE_COUNT).astype(np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, text_keys).astype(np.int32), features
    )


def _tokenize(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, hash and shape hash of each token."""
    char_classes = _CHAR_CLASS_TABLE.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = char_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]

    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        boundaries[:-1].astype(np.uint32), np.diff(boundaries)
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(_mix_hashes(positions << 8 | data), out=prefix_sums[1:])
    token_hashes = prefix_sums[ends] - prefix_sums[starts]

    is_repeat = np.zeros(len(token_hashes) + 1, bool)
    is_repeat[1:-1] = token_hashes[1:] == token_hashes[:-1]
    is_repeat[np.searchsorted(starts, offsets)] = False
    word_shapes = (
        1
        + is_repeat[:-1]
        + 2 * _CHAR_CASE_TABLE[data[starts]]
        + 6 * _CHAR_CASE_TABLE[data[ends - 1]]
    )
    return (
        starts,
        token_hashes,
        np.where(
            char_classes[starts] == _WORD, word_shapes.astype(np.uint32), token_hashes
        ),
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _ODD_MULTIPLIER
    return (mixed ^ mixed >> 15) * _ODD_MULTIPLIER
