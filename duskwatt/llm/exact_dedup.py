"""Exact deduplication using two-pass Bloom filtering.

The first pass builds a filter of possibly duplicated digests. The second groups only the rows that match the filter;
the rest pass straight through. A false positive becomes a single-row group, so the result is exact.

Texts are compared after collapsing each run of whitespace to one space; null equals empty. Exactly one row is kept per
group, even when whole rows are identical: the one with the smallest `doc_id`, with nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column
from duskwatt.llm.bloom import MAX_WORDS, BloomFilter
from duskwatt.llm.columns import WHITESPACE_CHARS, select_id_and_text, null_to_empty
from duskwatt.operators.joins import salted_join, collect_salts
from duskwatt.sources.scratch import materialize_counted


def text_digest(text: ColumnOrName) -> Column:
    """Return the hex SHA-256 of the whitespace-normalised text. The regex skips single spaces, the most common case."""
    return F.sha2(
        F.regexp_replace(
            null_to_empty(text),
            rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))",
            " ",
        ),
        256,
    )


def with_duplicate_stats(
    df: DataFrame, duplicate_filter: BloomFilter, digest: str, rank: Column
) -> DataFrame:
    """Add `copies`, the number of rows sharing each digest, and `first`, the minimum `rank` among them.

    `df` must have a materialized, unique `row` column, which is used to salt large groups across tasks.
    """
    candidates_df, unique_df = duplicate_filter.split(df, digest)
    stats_df = candidates_df.groupBy(digest).agg(
        F.min(rank).alias("first"), F.count("*").alias("copies"), collect_salts("row")
    )
    singletons_df = unique_df.withColumns(
        {"first": rank, "copies": F.lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        salted_join(candidates_df, stats_df, [digest], "row")
    )


def deduplicate_by_digest(
    df: DataFrame, duplicate_filter: BloomFilter, digest: ColumnOrName, rank: Column
) -> DataFrame:
    """Keep one row with the minimum `rank` per digest. Partial aggregation shuffles one row per group per task."""
    candidates_df, unique_df = duplicate_filter.split(df, digest)
    packed_df = candidates_df.select(
        as_column(digest).alias("digest"),
        rank.alias("rank"),
        F.struct("*").alias("row"),
    )
    return unique_df.union(
        packed_df.groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def exact_duplicates(docs: DataFrame, max_filter_words: int = MAX_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the id retained for its group), `group_size`, `kept` and `text_sha256`."""
    digests_df, row_count = materialize_counted(
        select_id_and_text(docs).select(
            "doc_id",
            text_digest("text").alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    duplicate_filter = BloomFilter.of_repeats(
        digests_df, "text_sha256", row_count, max_filter_words
    )
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    return with_duplicate_stats(
        digests_df, duplicate_filter, "text_sha256", rank
    ).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Drop exact duplicates, returning the retained rows unchanged with all their columns."""
    duplicate_filter = BloomFilter.of_repeats(
        docs, text_digest("text"), docs.count(), max_filter_words
    )
    return deduplicate_by_digest(
        docs,
        duplicate_filter,
        text_digest("text"),
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")),
    )
