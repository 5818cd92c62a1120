"""Tests for exact deduplication and the Bloom filters it uses."""

import pytest
from pyspark.sql import functions as F

from duskwatt.llm.bloom import BloomFilter, bloom_anti_join
from duskwatt.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    get_physical_plan,
    prose,
    projected_row_counts,
)

DOCS = [
    (5, "a b"),
    (3, "a \t\r\n b"),
    (4, "a\nb"),
    (6, " a b"),
    (7, "A b"),
    (8, "a\u00a0b"),
    (None, "a  b"),
]


def test_matches_duplicates_after_collapsing_ascii_whitespace(docs_of):
    actual = projected_row_counts(
        exact_duplicates(docs_of(DOCS)), "doc_id", "keep_id", "group_size", "kept"
    )
    duplicates = {
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 3, 4, False),
        (None, 3, 4, False),
    }
    assert set(actual) == duplicates | {
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
    }


def test_treats_null_text_as_empty_and_deduplicates_identical_rows(docs_of):
    actual = projected_row_counts(
        exact_duplicates(docs_of(EDGE_CASE_DOCS)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual.total() == len(EDGE_CASE_DOCS)
    assert {
        (9001, 9001, 3, True),
        (9002, 9001, 3, False),
        (None, 9001, 3, False),
        (None, None, 1, True),
    } < set(actual)
    assert actual[9006, 9006, 2, True] == actual[9006, 9006, 2, False] == 1
    assert actual[9007, 9007, 1, True] == 2


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_deduplication_is_exact_even_with_saturated_bloom_filter(docs_of, filter_words):
    long_text = prose(0, 100_000)
    docs_df = docs_of(
        [(n, prose(n % 200, 5)) for n in range(300)]
        + [(400, long_text), (401, long_text)]
        + EDGE_CASE_DOCS
    )
    deduped_df = drop_exact_duplicates(docs_df, filter_words)
    assert_input_columns_preserved(deduped_df, docs_df)
    ids = [
        doc_id for (doc_id,) in projected_row_counts(deduped_df, "doc_id").elements()
    ]
    assert sorted(ids, key=str) == sorted(
        [*range(200), 400, 9001, 9003, 9004, 9005, 9006, 9007, 9007, None], key=str
    )


def test_bloom_filter_flags_all_duplicates_and_most_unique_keys_skip_shuffle(spark):
    keys_df = spark.range(20_000).select(
        F.when(F.col("id") < 2000, F.col("id") % 500).otherwise(F.col("id")).alias("id")
    )
    candidates_df, unique_df = BloomFilter.of_repeats(keys_df, "id", 20_000).split(
        keys_df, "id"
    )
    assert unique_df.filter("id < 500").count() == 0
    assert 2000 <= candidates_df.count() < 2400
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_bloom_anti_join_removes_only_matching_keys(spark):
    unmatched_df = bloom_anti_join(
        spark.range(5000), F.col("id"), spark.range(0, 9000, 3)
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [
        n for n in range(5000) if n % 3
    ]
