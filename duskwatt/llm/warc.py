"""Write pages to WARC files and read WARC files into DataFrames.

I/O uses Spark's writer and file listing, so it works on any storage the cluster can access and task retries do not
produce duplicate output. Files are read in parallel, each one sequentially by a single task.
"""

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duskwatt.llm.batches import SLICE_BYTES, map_slices
from duskwatt.llm.bloom import BloomFilter
from duskwatt.llm.columns import content_key, null_to_empty
from duskwatt.llm.exact_dedup import deduplicate_by_digest, with_duplicate_stats
from duskwatt.llm.warc_records import (
    CorruptArchiveError,
    Record,
    serialize_record,
    read_records,
    format_sha1_digest,
)
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.sources.folders import Folder
from duskwatt.sources.scratch import materialize_counted

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, date string, page_id long,"
    " refers_to long, refers_to_record string, payload_bytes long, payload_digest string, payload binary,"
    " problem string"
)

# WARC profile URI for a revisit record whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>\s]")
_INTEGER_PATTERN = re.compile("-?[0-9]{1,19}")

# Object stores implement rename as a copy, so run renames concurrently.
_MAX_CONCURRENT_RENAMES = 32


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ascii(key_parts)).urn}>"


def _build_gzip_member(page: dict, date: str, compression_level: int) -> bytes:
    """Serialize a page as a response record, or as a headers-only revisit record if it duplicates a `first` page."""
    original = page["first"]
    payload = page["payload"] or b""
    digest, size = (
        (page["sha1"], page["size"])
        if original
        else (hashlib.sha1(payload).digest(), len(payload))
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], digest, page["row"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            date, original["page_id"], original["url"], digest, None
        )
        fields["Refers-To-Page-ID"] = original["page_id"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return serialize_record(fields, http_headers.encode() + payload, compression_level)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer restores as the line separator.

    The last byte is the most significant byte of the uncompressed size, so it is zero below 16 MiB. If it is
    nonzero, an empty member is appended first.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return response rows with `payload` and revisit rows with `first`, without shuffling unique payloads."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    size = F.length("payload")
    key = content_key("payload")
    row_id = F.monotonically_increasing_id()
    small_df = payloads.where(size < min_revisit_bytes)
    large_df = payloads.where(size >= min_revisit_bytes)
    metadata_columns = {
        "key": key,
        "sha1": F.unhex(F.sha1("payload")),
        "size": size,
        "row": row_id,
    }
    metadata_df, count = materialize_counted(
        large_df.withColumns(metadata_columns).drop("payload")
    )
    duplicate_filter = BloomFilter.of_repeats(metadata_df, "key", count)

    order_by = [F.isnull("page_id").alias("unnamed"), "page_id", "url"]
    revisits = with_duplicate_stats(
        metadata_df, duplicate_filter, "key", F.struct(*order_by, "row")
    ).where("row != first.row")
    records = [
        deduplicate_by_digest(large_df, duplicate_filter, key, F.struct(*order_by)),
        revisits.drop("key", "copies"),
    ]
    return union_all(
        [*records, small_df.withColumn("row", row_id)]
        if min_revisit_bytes > 0
        else records
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> None:
    """Write one WARC record per row to the new directory `path`, with one `*.warc.gz` file per partition.

    The payload is the UTF-8 encoded `html`, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the first row by `page_id` (nulls last) and `url` becomes a response, and the rest become revisits.
    Null IDs and URLs are omitted from the header. Whitespace and control characters in URLs are percent-encoded.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def serialize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "member": [
                _strip_trailing_zero(_build_gzip_member(page, date, compression_level))
                for page in batch.to_pylist()
            ]
        }

    members = map_slices(
        _plan_records(pages, min_revisit_bytes),
        "payload",
        serialize_batch,
        "member binary",
    )
    members.select(F.col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    part_files = [name for name in folder.names() if name.endswith(".txt")]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.move,
                part_files,
                (
                    folder / f"{name.removesuffix('.txt')}.warc.gz"
                    for name in part_files
                ),
            )
        )


def _parse_long(value: str | None) -> int | None:
    return (
        int(value)
        if value
        and _INTEGER_PATTERN.fullmatch(value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def _record_to_row(record: Record) -> dict:
    get_field = record.fields.get
    is_revisit = get_field("warc-type") == "revisit"
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "url": get_field("warc-target-uri")
        and get_field("warc-target-uri").strip("<>"),
        "date": get_field("warc-date"),
        "page_id": _parse_long(get_field("page-id")),
        "refers_to": _parse_long(get_field("refers-to-page-id")),
        "refers_to_record": get_field("warc-refers-to"),
        "payload_bytes": (
            _parse_long(record.http.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload_digest": get_field("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": None if is_revisit else record.payload,
    }


def _open_archive(path: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, file_path = FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return BufferedReader(filesystem.open_input_file(file_path), SLICE_BYTES)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    stream_from_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the `*.warc.gz` files at `path` into one `RECORD_SCHEMA` row per record, verifying framing and digests.

    Revisit records have a null `payload` but carry the size and digest of the original payload. `offset` is the
    byte offset of the record's gzip member in its `file`.

    Args:
        strict: If True, a corrupt record fails the job. Otherwise it produces a row with only `file`, `offset` and
            `problem`, and reading resumes at the file's next valid record.
        max_record_bytes: Maximum decompressed record size. Larger records are treated as corrupt.
        stream_from_bytes: Spark loads files below this size whole. Other files are streamed by the task, which
            requires a filesystem that Arrow also supports: a mounted directory, HDFS, S3, GCS or Azure.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(file_path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for offset, result in read_records(stream, max_record_bytes):
            row = (
                _record_to_row(result)
                if isinstance(result, Record)
                else {"problem": str(result)}
            )
            if strict and "problem" in row:
                raise CorruptArchiveError(f"{file_path} at byte {offset}: {result}")
            rows.append({"file": file_path, "offset": offset, **row})
            buffered_bytes += len(row.get("payload") or b"") + 512
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["file"].to_pylist(), batch["content"], strict=True
            ):
                with _open_archive(file_path, content) as stream:
                    yield from read_file(file_path, stream)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    is_small = F.col("length") < stream_from_bytes
    path_column = F.col("_metadata.file_path").alias("file")
    sources = [
        files.where(is_small).select(path_column, "content"),
        files.where(~is_small).select(path_column),
    ]
    return union_all(sources).mapInArrow(read_partition, RECORD_SCHEMA)


def extract_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for each response and revisit. Orphaned revisits have null `html`."""
    responses = records.where("record_type = 'response'")
    revisits, count = materialize_counted(
        records.where("record_type = 'revisit'").drop("payload")
    )
    candidates, _ = BloomFilter.of(revisits, "refers_to_record", count).split(
        responses, "record_id"
    )
    originals = candidates.selectExpr(
        "record_id AS refers_to_record", "payload"
    ).dropDuplicates(["refers_to_record"])
    pages = responses.unionByName(
        splittable_join(revisits, originals, ["refers_to_record"], "left")
    )
    return pages.selectExpr(
        "page_id", "url", "make_valid_utf8(string(payload)) AS html"
    )
