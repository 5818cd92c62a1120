"""Tests for the BPE automaton against a naive reference implementation and the tokenizers library."""

import json
import os
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duskwatt.llm.batches import flatten_bytes
from duskwatt.llm.bpe import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    Codec,
    decode_documents,
    encode_documents,
)
from duskwatt.llm.bpe_automaton import compile_merges
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    get_physical_plan,
    prose,
    projected_row_counts,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "'",
    " ",
    "\n",
]
EDGE_CASE_FRAGMENTS += ["e\u0301", "İ", "ΑΣ", "각", "\u11a8", "Å"]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def pair(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    codec, tokenizer = tokenizer_pair
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert codec.decode(ids, offsets).to_pylist() == [
        tokenizer.decode(token_ids, False) for token_ids in expected
    ]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("words", [5, 200])
def test_automaton_matches_sequential_merges(words):
    for rng in map(Random, range(150)):
        merges = [
            (rng.randrange(new_id), rng.randrange(new_id), new_id)
            for new_id in range(2, rng.randrange(3, 25))
        ]
        byte_words = [
            bytes(rng.choices([0, 1], k=rng.randrange(1, 20))) for _ in range(words)
        ]
        tokens, offsets = compile_merges({0: 0, 1: 1}, merges).encode(
            *flatten_bytes(pa.array(byte_words))
        )
        actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [reference_bpe_merge(word, merges) for word in byte_words]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_codec_matches_reference_on_arbitrary_text(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_codec_matches_reference_on_common_unicode_scripts(pair):
    assert_matches_reference_tokenizer(
        pair,
        [
            " ".join(
                f"a{chr(codepoint) * 2}!{chr(codepoint)}1"
                for codepoint in range(0x3100)
            )
        ],
    )


def test_encodes_long_words_without_truncation(pair):
    assert_matches_reference_tokenizer(
        pair, ["a" * 30_001, "!" * 9_999, prose(1, 5000).replace(" ", "")]
    )


def test_rejects_unsupported_tokenizer_definitions():
    with pytest.raises(ValueError, match="earlier merges"):
        compile_merges({0: 0}, [(1, 0, 2), (0, 0, 1)])
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        Codec(json.dumps(spec))


def test_encodes_and_decodes_documents_without_shuffle(docs_of):
    rows = [(1, prose(1)), (2, prose(2, 60_000)), *EDGE_CASE_DOCS]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected_ids = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected_texts = Counter(
        (doc_id, tokenizer.decode(token_ids, False))
        for doc_id, token_ids in expected_ids
    )
    encoded_df = encode_documents(docs_of(rows), decoded=True)
    assert projected_row_counts(encoded_df, "doc_id", "n_tokens", "ids") == Counter(
        (doc_id, len(token_ids), np.array(token_ids, TOKEN_ID_DTYPE).tobytes())
        for doc_id, token_ids in expected_ids
    )
    assert (
        projected_row_counts(encoded_df, "doc_id", "decoded")
        == projected_row_counts(decode_documents(encoded_df), "doc_id", "text")
        == expected_texts
    )
    assert "hashpartitioning" not in get_physical_plan(encoded_df)


def test_null_ids_decode_to_empty_string(spark):
    assert decode_documents(
        spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids")
    ).collect() == [(1, "")]
