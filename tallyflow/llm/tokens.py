"""Batch-encode texts to token ids using a ``tokenizers`` definition, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice, product
from threading import Timer

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyflow.llm.batches import flatten_texts
from tallyflow.llm.memory import releasing_memory

_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 64
_IDLE_SECONDS = 3.0
_expiry_timers: list[Timer] = []


def _build_pair_table(pairs: Iterable[str]) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte pair, that is true for each of ``pairs``."""
    table = np.zeros(2**16, bool)
    table[[int.from_bytes(pair.encode(), "big") for pair in pairs]] = True
    return table


# The byte-level pre-tokenizer always splits between the characters of these pairs, regardless of context.
_SAFE_SPLIT_PAIRS = _build_pair_table(
    [
        *map("".join, product(string.ascii_letters + string.digits, " \n.,!?;:#$%&*")),
        *map("".join, product(string.punctuation, " \n")),
    ]
)
_TWO_BYTE_LETTERS = _build_pair_table(filter(str.isalpha, map(chr, range(0x80, 0x800))))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split there and the
    words are looked up in a bounded cache. Other tokenizer types encode each text without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _supports_safe_splits(json.loads(definition))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, returning the concatenated uint32 token ids and each text's offsets into them."""
        data, bounds = flatten_texts(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_split[1:-1] = _find_split_points(data)
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        packed, word_bounds = flatten_texts(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = packed.view(np.uint32)
        return ids, word_bounds[np.searchsorted(splits, bounds)] // ids.itemsize

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 3 // 4))
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [words[i] for i in indices], add_special_tokens=False
            )
            for i, encoding in zip(indices, encodings):
                packed[i] = array("I", encoding.ids).tobytes()
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = packed[i]
        return pa.array(packed, pa.large_binary())


@contextmanager
def shared_encoder(
    definition: str, idle_seconds: float = _IDLE_SECONDS
) -> Iterator[Encoder]:
    """Yield the encoder shared by all tasks in this worker process.

    Its cache is reused across a stage's tasks and expires after ``idle_seconds`` to free memory for other stages.
    """
    while _expiry_timers:
        _expiry_timers.pop().cancel()
    try:
        yield _get_cached_encoder(definition)
    finally:
        timer = Timer(idle_seconds, releasing_memory()(_get_cached_encoder.cache_clear))
        timer.daemon = True
        timer.start()
        _expiry_timers.append(timer)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return the cached encoder. Tokenizer parallelism is off by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points between adjacent bytes. Two-byte letters are treated like ASCII letters."""
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    after_letters = np.flatnonzero(_TWO_BYTE_LETTERS.take(pairs[:-1])) + 1
    pairs[after_letters] = pairs[after_letters] & 0xFF | ord("a") << 8
    return _SAFE_SPLIT_PAIRS.take(pairs)


def _supports_safe_splits(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_unsafe_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _find_split_points(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in definition.get("added_tokens", [])
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or has_unsafe_token
    )
