"""The framing of a ``.warc.zst`` file: an optional dictionary in a skippable frame, then a frame per record.

See "Zstandard Compression for WARC Files 1.0" and, for the frames themselves, RFC 8878.
"""

from __future__ import annotations

import io
import re
import struct
import sys
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Skippable frames use these sixteen magic numbers, one of which is reserved for the dictionary.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
MAX_DICTIONARY_BYTES = 2**24

_MAGIC_BYTES = 4
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RUN_LENGTH_BLOCK = 1
_SEARCH_BYTES = 2**16
# Resync on dictionary frames too, or corruption just before one would lose every record that depends on it.
_RESYNC_PATTERN = re.compile(
    b"|".join(
        map(re.escape, [zstandard.FRAME_HEADER, struct.pack("<I", DICTIONARY_MAGIC)])
    )
)


class InvalidArchive(ValueError):
    """Raised when archive data does not conform to the format."""


class Frame(NamedTuple):
    """A frame's byte range in its file, with either its decoded ``content`` or a decoding ``error``."""

    offset: int
    length: int
    content: bytes | None
    error: str | None


class Split(NamedTuple):
    """A file split covering the frames that begin in ``[start, end)``, with the offset of the preceding ``dictionary``."""

    start: int
    end: int
    dictionary: int | None


WHOLE_FILE = Split(0, sys.maxsize, None)


def skippable_header(magic: int, size: int) -> bytes:
    """Build the header of a skippable frame with a payload of ``size`` bytes."""
    return struct.pack("<II", magic, size)


def read_frames(
    stream: BinaryIO, max_frame_bytes: int, split: Split = WHOLE_FILE
) -> Iterator[Frame]:
    """Decode a split of a seekable stream one frame at a time, resuming at the next frame after corrupt data."""
    return (
        frame
        for frame, _ in _scan_frames(stream, max_frame_bytes, split)
        if frame.content is not None or frame.error
    )


def plan_splits(
    stream: BinaryIO, max_frame_bytes: int, split_bytes: int
) -> Iterator[Split]:
    """Divide a stream into independently readable splits that together yield the same frames as a full read.

    Split boundaries are found by following block headers rather than by searching for a magic number,
    which could also appear inside a record that contains a nested archive.
    """
    file_size = stream.seek(0, io.SEEK_END)
    split = Split(0, split_bytes, None)
    while split.start < file_size:
        yield split
        start, dict_offset = (
            _find_split_end(stream, max_frame_bytes, split)
            if split.end < file_size
            else (file_size, None)
        )
        split = Split(start, start + split_bytes, dict_offset)


def _find_split_end(
    stream: BinaryIO, max_bytes: int, split: Split, skim: bool = True
) -> tuple[int, int | None]:
    """Return the end offset of a split's last frame and the offset of the dictionary in effect there.

    A ``skim`` scan falls back to full decoding if it hits an error or does not end on a valid data frame.
    """
    for frame, dict_offset in _scan_frames(stream, max_bytes, split, skim):
        if skim and frame.error:
            break
    if skim and frame.content is None:
        return _find_split_end(stream, max_bytes, split, skim=False)
    return frame.offset + frame.length, dict_offset


def _scan_frames(
    stream: BinaryIO, max_bytes: int, split: Split, skim: bool = False
) -> Iterator[tuple[Frame, int | None]]:
    """Yield frames of every type with the latest dictionary offset. With ``skim``, decode only the last frame."""
    file_size = stream.seek(0, io.SEEK_END)
    decompressor = zstandard.ZstdDecompressor()
    dict_offset = split.dictionary
    if dict_offset is not None:
        stream.seek(dict_offset + _MAGIC_BYTES)
        decompressor = _load_dictionary_decompressor(stream)
    offset = stream.seek(split.start)
    stop = min(file_size, split.end)
    while offset < stop:
        content = error = None
        try:
            magic = int.from_bytes(_read_exactly(stream, _MAGIC_BYTES), "little")
            if magic == zstandard.MAGIC_NUMBER:
                frame = _read_frame_after_magic(stream, max_bytes)
                content = (
                    None
                    if skim and stream.tell() < stop
                    else _decode(frame, decompressor, max_bytes)
                )
            elif magic == DICTIONARY_MAGIC:
                decompressor, dict_offset = (
                    _load_dictionary_decompressor(stream),
                    offset,
                )
            elif magic in SKIPPABLE_MAGICS:
                stream.seek(
                    _read_skippable_size(
                        stream, file_size - stream.tell() - _MAGIC_BYTES
                    ),
                    io.SEEK_CUR,
                )
            else:
                raise InvalidArchive("no Zstandard frame starts here")
        except (InvalidArchive, zstandard.ZstdError) as exc:
            error = str(exc)
            stream.seek(_find_next_frame(stream, offset + 1, file_size))
        end = stream.tell()
        yield Frame(offset, end - offset, content, error), dict_offset
        offset = end


def _load_dictionary_decompressor(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary stored either uncompressed or as one frame that needs no dictionary."""
    data = _read_exactly(stream, _read_skippable_size(stream, MAX_DICTIONARY_BYTES))
    if data.startswith(zstandard.FRAME_HEADER):
        data = _decode(data, zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES)
    return zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(data, zstandard.DICT_TYPE_FULLDICT)
    )


def _read_skippable_size(stream: BinaryIO, max_bytes: int) -> int:
    size = int.from_bytes(_read_exactly(stream, _MAGIC_BYTES), "little")
    if size > max_bytes:
        raise InvalidArchive(f"a skippable frame claims {size} bytes")
    return size


def _read_frame_after_magic(stream: BinaryIO, max_bytes: int) -> bytes:
    """Return the complete frame whose magic number was just read, following block headers to find its end."""
    frame = bytearray(zstandard.FRAME_HEADER + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, _BLOCK_HEADER_BYTES)
        header = int.from_bytes(frame[-_BLOCK_HEADER_BYTES:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        frame += _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
        if len(frame) > max_bytes + zstandard.BLOCKSIZE_MAX:
            raise InvalidArchive(f"the frame is larger than {max_bytes} bytes")
    return bytes(frame + _read_exactly(stream, _CHECKSUM_BYTES * has_checksum))


def _decode(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress a frame. The decompressor validates the dictionary ID, the declared size and the checksum."""
    if zstandard.frame_content_size(frame) > max_bytes:
        raise InvalidArchive(f"the frame's content is larger than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _find_next_frame(stream: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _SEARCH_BYTES):
        stream.seek(offset)
        if match := _RESYNC_PATTERN.search(
            stream.read(_SEARCH_BYTES + _MAGIC_BYTES - 1)
        ):
            return offset + match.start()
    return file_size


def _read_exactly(stream: BinaryIO, num_bytes: int) -> bytes:
    data = stream.read(num_bytes)
    if len(data) < num_bytes:
        raise InvalidArchive("the file ends inside a frame")
    return data
