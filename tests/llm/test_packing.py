"""Tests for best-fit decreasing bin packing against an exhaustive search, and for the contents of packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duskwatt.llm import packing
from duskwatt.llm.bpe import TOKEN_ID_DTYPE
from duskwatt.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from duskwatt.llm.queries import packed_pieces
from tests.llm.test_bpe import tokenizer_path
from tests.llm.texts import EDGE_CASE_DOCS, prose, projected_row_counts


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_assigns_each_chunk_to_best_fit_bin(case):
    capacity, lengths = case
    bin_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    tokens_by_bin = Counter()
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        expected_offset = max(
            (used for used in tokens_by_bin.values() if used + lengths[i] <= capacity),
            default=0,
        )
        assert offsets[i] == tokens_by_bin[bin_ids[i]] == expected_offset
        tokens_by_bin[bin_ids[i]] += lengths[i]


@pytest.mark.parametrize("pool_tokens", [100, 1_000_000])
def test_packs_every_token_exactly_once_without_gaps(docs_of, configure, pool_tokens):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [(n, prose(n, 3 * n)) for n in range(40)] + [
        (50, "a " * 63),
        (51, prose(0, 9000)),
        *EDGE_CASE_DOCS,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )

    chunks = pack_documents(
        docs_of(rows), capacity=64, pool_tokens=pool_tokens
    ).collect()
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids) for chunk in chunks
        )
        == expected
    )
    tokens_by_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == tokens_by_sequence[chunk.sequence_id]
        tokens_by_sequence[chunk.sequence_id] += chunk.length
    assert all(
        chunk.sequence_tokens == tokens_by_sequence[chunk.sequence_id] <= 64
        for chunk in chunks
    )


@pytest.mark.parametrize("partitions, pool_tokens", [(1, 100), (4, 1_000_000)])
def test_packs_short_and_long_documents_across_pools_and_partitions(
    spark, configure, monkeypatch, partitions, pool_tokens
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(packing, "_SMALLEST_PARTITION_BYTES", 1)
    # Including the EOS token, 40 documents have 16 tokens (and could fill sequences on their own) and 40 have 48.
    docs_df = spark.range(0, 80, 1, partitions).selectExpr(
        "id AS doc_id", "repeat('a ', if(id < 40, 15, 47)) AS text"
    )
    sequences = assemble_sequences(
        pack_documents(docs_df, capacity=64, pool_tokens=pool_tokens), capacity=64
    ).collect()
    assert len(sequences) == 40
    assert all(
        (sequence.n_tokens, sequence.boundaries) == (64, [0, 48])
        for sequence in sequences
    )


def test_pads_sequences_unless_length_is_power_of_two(docs_of):
    chunks_df = pack_documents(
        docs_of([(1, "a a a a a"), (2, "a a a"), (3, None)]), capacity=8
    )
    sequences = (
        assemble_sequences(chunks_df, capacity=8, pad_id=7)
        .orderBy("n_tokens")
        .collect()
    )
    a_id = Tokenizer.from_file(tokenizer_path()).token_to_id("a</w>")
    assert [
        (np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist(), sequence.boundaries)
        for sequence in sequences
    ] == [
        ([a_id, a_id, a_id, 1], [0]),
        ([a_id, a_id, a_id, a_id, a_id, 1, 1, 7], [0, 6]),
    ]


def test_sample_corpus_padding_is_under_one_percent(spark, sample_dir):
    sequences = projected_row_counts(
        packed_pieces(spark, sample_dir), "sequence_id", "sequence_padding"
    )
    assert sum(padding for _, padding in sequences) < 0.01 * 2048 * len(sequences)
