"""Queries that run each corpus operator on a full table, summarizing large outputs as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duskwatt.llm.bpe import encode_documents
from duskwatt.llm.exact_dedup import exact_duplicates
from duskwatt.llm.html_text import extract_main_text
from duskwatt.llm.near_dedup import near_duplicates
from duskwatt.llm.packing import pack_documents, build_chunk_manifest
from duskwatt.llm.quality import score_quality
from duskwatt.llm.repeats import remove_repeats
from duskwatt.llm.secret_scan import scan_secrets
from duskwatt.llm.superminhash import Similarity
from duskwatt.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from duskwatt.llm.warc import read_archives, write_archives
from duskwatt.sources.scratch import scratch_path
from duskwatt.sources.tables import create_local_dataframe

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/pages.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed, using the rule that matches its URL and falling back to its aliases."""
    return classify_urls(
        read_pages(spark, sf_dir), create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and by verdict (live or widely copied example).

    A span covers the full match, so an assignment's span runs from its name to the end of its value.
    """

    def filter_secrets(field: str, value: object) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def format_spans(secrets: Column) -> Column:
        fields = ("match_start", "rank", "end", "kind")
        spans = F.sort_array(
            F.transform(
                secrets, lambda s: F.struct(*(s[name].alias(name) for name in fields))
            )
        )
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["match_start"], s["end"])
            ),
            ",",
        )

    def count_by(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    documents = scan_secrets(read_documents(spark, sf_dir)).per_document()
    return documents.select(
        "doc_id",
        *count_by("kind", "assign", "access", "hex"),
        F.sha2(format_spans(filter_secrets("sure", True)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *count_by("verdict", "live", "example"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    return extract_main_text(read_pages(spark, sf_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(read_documents(spark, sf_dir), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 2,048 tokens."""
    return build_chunk_manifest(pack_documents(read_documents(spark, sf_dir)))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 85% Jaccard threshold on three-word shingles."""
    return near_duplicates(
        read_documents(spark, sf_dir), Similarity(width=3, percent=85)
    ).drop("text_key")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main quality signals, whether it is kept, and its probability of being good."""
    scored, _ = score_quality(read_documents(spark, sf_dir))
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *signals, "base_failed", "kept", "p_good")


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and which document is kept."""
    return exact_duplicates(read_documents(spark, sf_dir))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back each page's record."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_pages(spark, sf_dir), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
