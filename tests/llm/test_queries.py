"""Integration tests that run the corpus queries and pipeline on complete datasets."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duskwatt.llm import queries, sql
from duskwatt.llm.bpe import TOKEN_ID_DTYPE
from tests.compare import assert_same_rows, row_counts
from tests.llm.test_bpe import tokenizer_path
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.texts import prose


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return data_dir(0.001)


@pytest.fixture(scope="module")
def documents(small_dir):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]


def test_exact_copies_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        expected = conn.sql(sql.EXACT_COPIES).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, sample_dir).toArrow(), expected)


def test_near_copies_match_brute_force(spark, small_dir, documents):
    assert row_counts(queries.near_copies(spark, small_dir)) == brute_force_near_dedup(
        documents, 3, 85
    )


def test_repeat_removal_matches_reference(spark, small_dir, documents):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_remove_repeats(
            documents, 200
        )
    )
    assert row_counts(queries.repeat_removal(spark, small_dir)) == expected


def test_token_round_trip_matches_reference_tokenizer(spark, small_dir, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text in documents:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(content).hexdigest()
            for content in (
                np.array(ids, TOKEN_ID_DTYPE),
                tokenizer.decode(ids, False).encode(),
            )
        )
        expected[doc_id, len(ids), *digests] += 1
    assert row_counts(queries.token_round_trip(spark, small_dir)) == expected


def test_main_texts_match_sample_page_articles(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "(?:<[^>]*>)+",
            re.search("<article>.*</article>", page["html"], re.DOTALL)[0],
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert row_counts(queries.main_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.secret_spans,
        queries.main_texts,
        queries.token_round_trip,
        queries.packed_pieces,
        queries.near_copies,
        queries.quality_verdicts,
        queries.repeat_removal,
        queries.exact_copies,
        queries.archive_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, query):
    for filename in ("documents.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{filename}").empty_table(), tmp_path / filename
        )
    assert query(spark, str(tmp_path)).collect() == []
