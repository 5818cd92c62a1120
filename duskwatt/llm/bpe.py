"""Corpus-scale byte-pair encoding and decoding using a tokenization automaton.

A `tokenizer.json` is compiled once and its tables are broadcast; their size depends only on the vocabulary.
No shuffle is needed. Each task splits a slice of its texts into words and runs the distinct words through the automaton
in one vectorised pass, so a repeated word costs only a lookup.

`ids` is binary: little-endian unsigned 32-bit integers, the layout that training loaders memory-map. Null or empty text
has no ids, and null or empty ids decode to an empty string. Each row is encoded in full, independently of other rows
and of its `doc_id`.
"""

import json
import os
import pickle
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from duskwatt.llm.batches import to_binary_array, flatten_bytes, map_slices
from duskwatt.llm.bpe_automaton import WORD_END, compile_merges
from duskwatt.llm.columns import select_id_and_text
from duskwatt.llm.word_splitting import BYTE_OF, WordSplitter

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Larger slices have a lower proportion of distinct chunks.
ENCODING_SLICE_BYTES = 2 << 20

# In a word list, an added token is stored as this byte (never valid in UTF-8) followed by its id.
_ADDED_TOKEN_MARKER = b"\xff"


def _concat_ids_by_group(
    ids: pa.Array, indices: pa.Array | np.ndarray, groups: pa.ListArray
) -> pa.Array:
    """Take `ids` at `indices`, one per element of `groups`, and concatenate them into one binary value per group."""
    data, offsets = flatten_bytes(ids.take(indices))
    return to_binary_array(data, offsets[groups.offsets.to_numpy()])


class Codec:
    """Encodes and decodes Arrow arrays according to a byte-level BPE `tokenizer.json`, adding no special tokens."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [
            (token["normalized"] and spec["normalizer"]) or " " in token["content"]
            for token in added_tokens
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported)
            or any(chr(codepoint) not in model["vocab"] for codepoint in BYTE_OF)
        ):
            raise ValueError(
                "Only plain byte-level BPE with literal added tokens can be compiled"
            )
        self._splitter = WordSplitter(tokenizer, spec)
        self._decoder = tokenizer.decoder

        vocab = model["vocab"]
        symbols = {vocab[chr(codepoint)]: byte for codepoint, byte in BYTE_OF.items()}
        if suffix := model.get("end_of_word_suffix"):
            symbols |= {
                vocab[chr(codepoint) + suffix]: byte + WORD_END
                for codepoint, byte in BYTE_OF.items()
            }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = compile_merges(
            symbols,
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )

        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or r"\b\B"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def _encode_words(self, words: pa.ListArray) -> pa.Array:
        """Encode each word list as one binary value of token ids. Each distinct word is encoded only once."""
        dict_encoded = words.flatten().dictionary_encode()
        word_bytes, offsets = flatten_bytes(dict_encoded.dictionary)
        tokens, token_offsets = self.automaton.encode(word_bytes, offsets)
        is_added_token = pa.array(word_bytes[offsets[:-1]] == _ADDED_TOKEN_MARKER[0])
        added_token_ids = pc.binary_slice(
            dict_encoded.dictionary, 1, 1 + TOKEN_ID_DTYPE.itemsize
        )
        ids = pc.if_else(
            is_added_token,
            added_token_ids,
            to_binary_array(tokens.astype(TOKEN_ID_DTYPE), token_offsets),
        )
        return _concat_ids_by_group(ids, dict_encoded.indices, words)

    def _words_and_added(self, chunk: str) -> list[bytes]:
        words = []
        for i, part in enumerate(re.split(f"({self._added_pattern})", chunk)):
            words += (
                [
                    _ADDED_TOKEN_MARKER
                    + np.array(self._added[part], TOKEN_ID_DTYPE).tobytes()
                ]
                if i % 2
                else self._splitter.words(part)
            )
        return words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and each text's offset into it."""
        chunks = self._splitter.chunks(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        has_added_token = pc.match_substring_regex(
            dict_encoded.dictionary, self._added_pattern
        ).to_numpy(zero_copy_only=False)
        is_plain = self._splitter.are_plain(dict_encoded.dictionary) & ~has_added_token
        fast_path_words = self._splitter.plain_words(
            dict_encoded.dictionary.filter(is_plain)
        )
        slow_path_words = pa.array(
            map(
                self._words_and_added,
                dict_encoded.dictionary.filter(~is_plain).to_pylist(),
            ),
            fast_path_words.type,
        )
        positions = (
            np.where(
                is_plain,
                np.cumsum(is_plain),
                len(fast_path_words) + np.cumsum(~is_plain),
            )
            - 1
        )

        ids = self._encode_words(pa.concat_arrays([fast_path_words, slow_path_words]))
        data, offsets = flatten_bytes(
            _concat_ids_by_group(
                ids, positions[dict_encoded.indices.to_numpy()], chunks
            )
        )
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence with the tokenizer's decoder, or join its tokens with spaces if there is none."""
        sequences = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._labels.take(ids)
        )
        if self._decoder is None:
            return pc.binary_join(sequences, " ")
        return pa.array(
            [self._decoder.decode(tokens.as_py()) for tokens in sequences], pa.string()
        )


class _PickleByValue:
    """Pickles a value with its class definitions, which broadcasts only reference. Unpickles to the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


@lru_cache(maxsize=4)
def broadcast_codec(context: SparkContext, tokenizer: str | None) -> Broadcast:
    """Broadcast the `Codec` for a local tokenizer file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    path = (
        Path(tokenizer)
        if tokenizer
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return context.broadcast(_PickleByValue(Codec(path.read_text(encoding="utf-8"))))


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, decoded: bool = False
) -> DataFrame:
    """Tokenize each row to `doc_id`, `n_tokens` and `ids`, optionally adding the `decoded` text in the same pass."""
    codec = broadcast_codec(docs.sparkSession.sparkContext, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = codec.value.encode(batch["text"])
        columns = {"n_tokens": np.diff(offsets), "ids": to_binary_array(ids, offsets)}
        return (
            columns | {"decoded": codec.value.decode(ids, offsets)}
            if decoded
            else columns
        )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if decoded else ""
    )
    return map_slices(
        select_id_and_text(docs), "text", encode_batch, schema, ENCODING_SLICE_BYTES
    )


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. An id outside the vocabulary range fails the job."""
    codec = broadcast_codec(encoded.sparkSession.sparkContext, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        data, offsets = flatten_bytes(batch["ids"].fill_null(b""))
        return {
            "text": codec.value.decode(
                data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
        }

    return map_slices(
        encoded.selectExpr("bigint(doc_id) AS doc_id", "ids"),
        "ids",
        decode_batch,
        "doc_id long, text string",
    )
