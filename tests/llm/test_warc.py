"""Test WARC round trips and that corruption only affects the corrupt record. All pages and corruption are synthetic."""

import hashlib
import io
import random

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallyflow.llm.warc import extract_page_id, read_archives, write_archives
from tallyflow.llm.warc_records import parse_record, render_record
from tallyflow.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    InvalidArchive,
    plan_splits,
    read_frames,
    skippable_header,
)
from tests.llm.support import sorted_rows, generate_text, table

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.org/",
}
RECORDS = [
    render_record(HEADERS, generate_text(seed, 200).encode()) for seed in range(60)
]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def archive(records, compress_dictionary=False):
    """Build the dictionary frame and record frames without using the library's writer."""
    dictionary = zstandard.train_dictionary(4096, RECORDS, k=64, d=8)
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compress_dictionary
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return [
        skippable_header(DICTIONARY_MAGIC, len(dict_bytes)) + dict_bytes,
        *map(compressor.compress, records),
    ]


def contents(frames, max_bytes=2**20):
    return [
        frame.content for frame in read_frames(io.BytesIO(b"".join(frames)), max_bytes)
    ]


@pytest.mark.parametrize("max_loaded_bytes", [2**26, 0], ids=["loaded", "streamed"])
def test_pages_round_trip_with_revisits(spark, tmp_path, max_loaded_bytes):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (i, f"http://example.org/{i}", generate_text(i, 300)) for i in range(100, 190)
    ]
    rows += [
        (1, None, large_html),
        (3, "a b\r\nWARC-Type: x", large_html),
        (2, "", large_html),
        (2, "", large_html),
        (None, "u", large_html),
    ]
    rows += [
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (-7, "u", ""),
        (8, "u", "\r\n\r\nWARC/1.1" * 500_000),
    ]
    path = str(tmp_path / "with space")
    write_archives(pages(spark, rows), path)

    records_df = read_archives(
        spark, path, strict=True, max_loaded_bytes=max_loaded_bytes
    )
    actual_df = records_df.select(
        extract_page_id("record_id"),
        "payload_bytes",
        "payload_sha1",
        extract_page_id("refers_to"),
        "payload",
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 3
        reference_and_payload = (3, b"") if is_revisit else (None, payload)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *reference_and_payload,
            )
        )
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)
    magic_numbers = {
        file.read_bytes()[:4] for file in (tmp_path / "with space").glob("*.warc.zst")
    }
    assert magic_numbers == {DICTIONARY_MAGIC.to_bytes(4, "little")}


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "empty"))
    assert read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_corrupt_record_is_reported_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(archive([RECORDS[0], RECORDS[1][:-1], RECORDS[2]]))
    )
    errors = [
        row.error
        for row in read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    ]
    assert errors == [None, "the record does not end with a blank line", None]
    with pytest.raises(PythonException, match="a.warc.zst, byte"):
        read_archives(spark, str(tmp_path), strict=True).collect()


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(b"".join(archive(RECORDS)))
    (tmp_path / "empty.warc.zst").touch()
    unsplit_df = read_archives(spark, str(tmp_path), strict=True)
    split_df = read_archives(
        spark, str(tmp_path), strict=True, max_loaded_bytes=0, split_bytes=8000
    )
    assert sorted_rows(split_df.collect()) == sorted_rows(unsplit_df.collect())
    partition_ids = [
        partition_id
        for (partition_id,) in split_df.selectExpr("spark_partition_id()").collect()
    ]
    assert (
        len(partition_ids) == len(RECORDS)
        and max(map(partition_ids.count, partition_ids)) < len(RECORDS) / 2
    )


@pytest.fixture(scope="module")
def pieces():
    """Return archive fragments: valid frames, two dictionaries, padding, a nested archive, and corrupt data."""
    dict_frame, first, second = archive(RECORDS[:2])
    other_dict = zstandard.train_dictionary(2048, RECORDS[20:], k=64, d=8).as_bytes()
    nested = zstandard.compress(
        b"".join(
            zstandard.compress(random.Random(seed).randbytes(900)) for seed in range(3)
        )
    )
    bit_flipped = second[:40] + bytes([second[40] ^ 1]) + second[41:]
    skippable = [
        skippable_header(DICTIONARY_MAGIC, len(other_dict)) + other_dict,
        skippable_header(0x184D2A50, 2) + b"\n\n",
    ]
    return [
        dict_frame,
        first,
        second,
        nested,
        *skippable,
        bit_flipped,
        second[:50],
        first[:-2],
        dict_frame[:100],
        b"junk",
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 10), max_size=12), st.integers(1, 5000))
def test_split_reads_match_full_read(pieces, indices, split_bytes):
    stream = io.BytesIO(b"".join(pieces[index] for index in indices))
    splits = list(plan_splits(stream, 2**20, split_bytes))
    split_frames = [
        frame for split in splits for frame in read_frames(stream, 2**20, split)
    ]
    assert split_frames == list(read_frames(stream, 2**20))


@pytest.mark.parametrize("compress_dictionary", [False, True])
def test_reads_compressed_and_uncompressed_dictionaries(compress_dictionary):
    assert contents(archive(RECORDS, compress_dictionary)) == RECORDS


def test_frames_require_dictionary_but_not_size_or_checksum():
    assert contents(archive(RECORDS[:2])[1:]) == [None, None]
    assert (
        contents(
            [zstandard.ZstdCompressor(write_content_size=False).compress(RECORDS[0])]
        )
        == RECORDS[:1]
    )


def test_reading_resumes_after_corrupt_frame():
    dict_frame, first, second, third = archive(RECORDS[:3])
    bit_flipped = second[:40] + bytes([second[40] ^ 1]) + second[41:]
    for corrupt_frame in (bit_flipped, second[:50], b"junk" * 50_000):
        assert contents([dict_frame, first, corrupt_frame, third]) == [
            RECORDS[0],
            None,
            RECORDS[2],
        ]
    assert contents([dict_frame, first, second[:-2]]) == [RECORDS[0], None]


def test_finds_dictionary_of_archive_appended_after_corrupt_data():
    assert contents([b"junk", *archive(RECORDS[:2], compress_dictionary=True)]) == [
        None,
        *RECORDS[:2],
    ]


def test_rejects_frame_exceeding_decompressed_size_limit():
    assert contents(
        [zstandard.compress(bytes(2**21)), zstandard.compress(b"ok")]
    ) == [None, b"ok"]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "version"),
        (b"WARC-Date", b"X-Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"X-URI", "warc-target-uri is missing"),
        (b"2024-01-02T", b"yesterday ", "warc-date is malformed"),
        (b"WARC-Type:", b"WARC-Type", "malformed header line"),
        (b"Content-Length: 4", b"Content-Length: 5", "the block has 4 bytes"),
        (
            b"Content-Length: 4",
            b"Content-Length: 4\r\ncontent-length: 4",
            "content-length is malformed",
        ),
        (b"body", b"b0dy", "warc-block-digest does not match"),
        (b"body\r\n\r\n", b"body\r\n\r\n" + RECORDS[0], "content-length is 4"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejects_invalid_records(old, new, complaint):
    with pytest.raises(InvalidArchive, match=complaint):
        parse_record(render_record(HEADERS, b"body").replace(old, new))


def test_parses_folded_headers_and_hex_digests():
    extra_headers = {
        "X-Note": "one\r\n\ttwo",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'body').hexdigest()}",
    }
    record = parse_record(render_record(HEADERS | extra_headers, b"body"))
    assert (record.headers["x-note"], record.payload) == ("one two", b"body")
