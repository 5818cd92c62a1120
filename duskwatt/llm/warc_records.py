"""Serialize and parse WARC (ISO 28500) records, stored as one gzip member per record."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 14
_MAX_LENGTH_DIGITS = 100

# Every gzip member starts with two magic bytes followed by the deflate compression method ID.
_GZIP_MAGIC = b"\x1f\x8b\x08"


class CorruptArchiveError(ValueError):
    """A record failed framing or digest validation."""


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member, adding its length and block digest. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )


def iter_gzip_members(
    blocks: Iterable[bytes], max_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's compressed size and decompressed content, buffering one member at a time."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    compressed_size = 0
    for block in blocks:
        while block:
            try:
                content += decompressor.decompress(block, _INFLATE_BYTES)
            except zlib.error as error:
                raise CorruptArchiveError(f"broken gzip member: {error}") from error
            if len(content) > max_bytes:
                raise CorruptArchiveError(f"record of more than {max_bytes} bytes")
            remaining = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            compressed_size = compressed_size + len(block) - len(remaining)
            block = remaining
            if decompressor.eof:
                yield compressed_size, bytes(content)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                content = bytearray()
                compressed_size = 0
    if compressed_size:
        raise CorruptArchiveError("the file ends inside a gzip member")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, skipping the start line and joining folded lines."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(digest_header: str | None, content: bytes, digest_type: str) -> None:
    if digest_header:
        algorithm, _, expected = digest_header.partition(":")
        algorithm = algorithm.lower().replace("-", "")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            raise CorruptArchiveError(f"unknown {digest_type} digest {algorithm}")
        digest = hashlib.new(algorithm, content).digest()
        if expected.upper().rstrip("=") not in (
            b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise CorruptArchiveError(f"wrong {digest_type} digest")


@dataclass(frozen=True)
class Record:
    """A parsed record: WARC headers and any HTTP headers, keyed by lowercase name, and the raw payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def parse_record(content: bytes) -> Record:
    """Parse a record and verify any digests. The block is delimited by Content-Length, never by its contents."""
    raw_headers, _, body = content.partition(_BLANK_LINE)
    fields = _parse_headers(raw_headers)
    length = fields.get("content-length", "")
    if (
        not raw_headers.startswith(b"WARC/")
        or not length.isdecimal()
        or len(length) > _MAX_LENGTH_DIGITS
    ):
        raise CorruptArchiveError("no record header")
    block = body[: int(length)]
    if body[int(length) :] != _BLANK_LINE:
        raise CorruptArchiveError("wrong Content-Length")
    _verify_digest(fields.get("warc-block-digest"), block, "block")

    http_headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    if fields.get("warc-type") != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(fields.get("warc-payload-digest"), payload, "payload")
    return Record(fields, _parse_headers(http_headers), payload)


def _iter_blocks(file: BinaryIO, offset: int) -> Iterator[bytes]:
    file.seek(offset)
    return iter(partial(file.read, _BLOCK_BYTES), b"")


def _find_next_member(file: BinaryIO, offset: int) -> int | None:
    """Return the position of the first gzip magic bytes at or after `offset`, or None if there are none."""
    tail = b""
    for block in _iter_blocks(file, offset):
        window = tail + block
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            return offset - len(tail) + index
        offset = offset + len(block)
        tail = window[1 - len(_GZIP_MAGIC) :]
    return None


def read_records(
    file: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, Record | CorruptArchiveError]]:
    """Yield each record's gzip member offset with the parsed record, or with an error if it is corrupt.

    If a member cannot be decompressed, its end offset is unknown, so the reader resyncs at the next valid
    record. The skipped range is reported as a single error.
    """
    offset, is_resyncing = 0, False
    while offset is not None:
        try:
            for compressed_size, content in iter_gzip_members(
                _iter_blocks(file, offset), max_bytes
            ):
                try:
                    if content:
                        yield offset, parse_record(content)
                        is_resyncing = False
                except CorruptArchiveError as error:
                    if not is_resyncing:
                        yield offset, error
                offset += compressed_size
            return
        except CorruptArchiveError as error:
            if not is_resyncing:
                yield offset, error
            offset, is_resyncing = _find_next_member(file, offset + 1), True
