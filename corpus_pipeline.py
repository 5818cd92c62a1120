"""Pipeline from raw documents to packed training sequences.

The stages are quality filtering, exact deduplication, near deduplication, secret redaction and packing. Each consumes
the full output of the previous stage, and all but the last return the `documents` schema. The first stage drops rows
with null, empty or short text, and the second drops duplicate rows. Every stage also accepts such rows when run on its
own (see its operator's docstring), processes text of any length without truncation, and returns no rows for empty
input. The first four pass extra columns through unchanged, regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskwatt.llm.exact_dedup import drop_exact_duplicates
from duskwatt.llm.near_dedup import drop_near_duplicates
from duskwatt.llm.packing import pack_documents, build_chunk_manifest
from duskwatt.llm.quality import drop_low_quality
from duskwatt.llm.queries import read_documents
from duskwatt.llm.secret_scan import scan_secrets
from duskwatt.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or likely low quality based on the rules' votes."""
    return drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% five-word shingle similarity and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for redacted documents. No rows are dropped."""
    return scan_secrets(docs).redacted(
        derived={"n_chars": F.length("text").cast("long")}
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return a manifest of each chunk's position."""
    return build_chunk_manifest(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
