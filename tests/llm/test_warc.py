"""Tests for WARC archives: exact round trips, compatibility with plain gzip, and corruption handling."""

import gzip
import hashlib
from base64 import b32encode
from collections import Counter
from io import BytesIO

import pytest
from pyspark.errors import PythonException

from duskwatt.llm.warc import read_archives, write_archives
from duskwatt.llm.warc_records import (
    CorruptArchiveError,
    iter_gzip_members,
    serialize_record,
    parse_record,
    read_records,
)
from tests.llm.texts import prose, projected_row_counts

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
PAGES = [
    (3, "https://a.test/3", "same"),
    (1, "https://a.test/1", "same"),
    (1, "https://a.test/1", "same"),
    (None, "https://a.test/none", "same"),
    (5, None, None),
    (4, "", ""),
    (6, "https://a.test/a b\r\nWARC-Type: fake", RECORD_LIKE_PAYLOAD),
    (7, "https://a.test/long", "x" * (17 << 20)),
]


def digest(html):
    return b32encode(hashlib.sha1(html.encode()).digest()).decode()


def record(block, **headers):
    return serialize_record({"WARC-Type": "resource", **headers}, block, 6)


@pytest.mark.parametrize("stream_from_bytes", [0, 1 << 30])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, pages_of, tmp_path, stream_from_bytes
):
    archive_dir = tmp_path / "the crawl"
    write_archives(pages_of(PAGES), str(archive_dir))
    records = read_archives(
        spark, str(archive_dir), stream_from_bytes=stream_from_bytes
    ).collect()
    assert Counter(
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
        for r in records
    ) == {
        (1, "response", None, 4, digest("same")): 1,
        (1, "revisit", 1, 4, digest("same")): 1,
        (3, "revisit", 1, 4, digest("same")): 1,
        (None, "revisit", 1, 4, digest("same")): 1,
        (4, "response", None, 0, digest("")): 1,
        (5, "revisit", 4, 0, digest("")): 1,
        (
            6,
            "response",
            None,
            len(RECORD_LIKE_PAYLOAD) + 1,
            digest(RECORD_LIKE_PAYLOAD),
        ): 1,
        (7, "response", None, 17 << 20, digest(PAGES[-1][2])): 1,
    }
    by_id = {r.record_id: r for r in records}
    payloads = Counter(
        (r.page_id, by_id[r.refers_to_record or r.record_id].payload.decode())
        for r in by_id.values()
    )
    assert payloads == Counter((page_id, html or "") for page_id, _, html in PAGES)
    assert "https://a.test/a%20b%0D%0AWARC-Type:%20fake" in {r.url for r in records}

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: re") == len(PAGES)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, pages_of, tmp_path
):
    pages_df = pages_of(
        [(n, "u", html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]
    )
    write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=4)
    actual = projected_row_counts(
        read_archives(spark, str(tmp_path / "crawl")), "page_id", "refers_to"
    )
    assert set(actual) == {(0, None), (1, None), (2, None), (3, 2)}


@pytest.mark.parametrize("block_size", [1, 7, 1 << 20])
def test_reads_gzip_members_across_block_boundaries(block_size):
    contents = [b"", prose(1).encode(), b"\0" * 3_000_000, b"last"]
    members = [gzip.compress(content) for content in contents]
    stream = b"".join(members)
    blocks = (
        stream[offset : offset + block_size]
        for offset in range(0, len(stream), block_size)
    )
    assert list(iter_gzip_members(blocks, 1 << 30)) == list(
        zip(map(len, members), contents, strict=True)
    )


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"hello", b"jello", "block digest"),
        (b"Length: 5", b"Length: 4", "Length"),
        (b"WARC/", b"HTTP/", "header"),
    ],
)
def test_rejects_corrupt_record(old, new, problem):
    with pytest.raises(CorruptArchiveError, match=problem):
        parse_record(gzip.decompress(record(b"hello")).replace(old, new))


def test_verifies_hex_encoded_sha256_payload_digest():
    headers = {"WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'hello').hexdigest()}"}
    assert (
        parse_record(gzip.decompress(record(b"hello", **headers))).payload == b"hello"
    )
    with pytest.raises(CorruptArchiveError, match="payload digest"):
        parse_record(gzip.decompress(record(b"other", **headers)))


def test_rejects_record_exceeding_decompressed_size_limit():
    with pytest.raises(CorruptArchiveError, match="more than"):
        list(iter_gzip_members([record(b"\0" * 5_000_000)], 1000))


def test_corruption_raises_in_strict_mode_and_yields_error_rows_otherwise(
    spark, tmp_path
):
    valid = record(b"hello")
    corrupt = gzip.compress(gzip.decompress(valid).replace(b"hello", b"jello"))
    (tmp_path / "a.warc.gz").write_bytes(valid + corrupt + valid + valid[:-9])
    with pytest.raises(PythonException, match="wrong block digest"):
        read_archives(spark, str(tmp_path)).collect()
    rows = read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [(row.offset, row.payload, row.problem is None) for row in rows] == [
        (0, b"hello", True),
        (len(valid), None, False),
        (len(valid + corrupt), b"hello", True),
        (len(valid + corrupt + valid), None, False),
    ]


def read_payloads(archive, max_bytes=1 << 30):
    """Return (offset, payload) for each record. The payload is None for corrupt data."""
    return [
        (offset, getattr(result, "payload", None))
        for offset, result in read_records(BytesIO(archive), max_bytes)
    ]


def test_corrupt_or_truncated_member_does_not_affect_other_records():
    first, middle, last = (record(prose(seed).encode()[:300]) for seed in range(3))
    expected = [payload for _, payload in read_payloads(first + middle + last)]
    for i in range(len(middle)):
        for corrupt in (
            middle[:i] + bytes([middle[i] ^ 0x55]) + middle[i + 1 :],
            middle[: i + 1],
        ):
            before, between, after = read_payloads(first + corrupt + last)
            assert (before, after) == (
                (0, expected[0]),
                (len(first + corrupt), expected[2]),
            )
            assert between in [(len(first), None), (len(first), expected[1])]


@pytest.mark.parametrize("size", range((1 << 14) - 3, (1 << 14) + 3))
def test_resyncs_to_next_record_across_block_boundary(size):
    assert read_payloads(b"?" * size + record(b"hello")) == [
        (0, None),
        (size, b"hello"),
    ]


def test_corrupt_region_with_spurious_gzip_headers_is_reported_once():
    noise = b"?" + b"\x1f\x8b\x08" * 50 + gzip.compress(b"no record") + b"?"
    assert read_payloads(noise + record(b"hello")) == [
        (0, None),
        (len(noise), b"hello"),
    ]


def test_oversized_content_length_is_reported_as_corrupt():
    member = gzip.compress(b"WARC/1.1\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\n")
    assert read_payloads(member + record(b"hello")) == [
        (0, None),
        (len(member), b"hello"),
    ]


@pytest.mark.parametrize("stream_from_bytes", [0, 1 << 30])
def test_continues_reading_after_truncated_and_oversized_members(
    spark, tmp_path, stream_from_bytes
):
    members = [
        record(b"cut")[:40],
        record(b"one"),
        record(b"\0" * 5_000_000),
        record(b"two"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records_df = read_archives(
        spark,
        str(tmp_path),
        False,
        max_record_bytes=1000,
        stream_from_bytes=stream_from_bytes,
    )
    assert [row.payload for row in records_df.orderBy("offset").collect()] == [
        None,
        b"one",
        None,
        b"two",
    ]
