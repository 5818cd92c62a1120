"""Normalize and pre-tokenize text into words for byte-pair encoding (BPE), as configured in `tokenizer.json`."""

import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from duskwatt.llm.batches import to_binary_array, flatten_bytes, counts_to_offsets

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
)

# Split pattern for word-level vocabularies: English contractions, letter runs, single digits and symbol runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PER_CHARACTER_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)

_UNSEEN, _LETTER, _SIGN, _DIGIT, _CONTEXTUAL = range(5)
_BEFORE_SPACE = re.compile("(?<=[!-~])(?= )")
_HANGUL_JAMO = range(0x1100, 0x1200)


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class WordSplitter:
    """Applies a tokenizer's normalizer and pre-tokenizer, once per character if context-independent, else per chunk."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        if self._splitter is None or self.words("a b") not in (
            [b"a", b"b"],
            [b"a", b" b"],
        ):
            raise ValueError("The tokenizer must split words at spaces, and add none")
        self._drops_spaces = not self.words(" \t\n\v\f\r")
        steps = (
            *(config["normalizer"] or {}).get("normalizers", ()),
            *config["pre_tokenizer"].get("pretokenizers", ()),
        )
        self._by_character = steps == _PER_CHARACTER_NORMALIZERS
        self._kinds = self._normal_forms = None

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at whitespace into chunks that can be tokenized independently."""
        if self._drops_spaces:
            return pc.ascii_split_whitespace(texts)
        return pa.array(
            [_BEFORE_SPACE.split(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def words(self, text: str) -> list[bytes]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            word.translate(BYTE_OF).encode("latin-1")
            for word, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def _learn(self, code_point: int) -> None:
        character = chr(code_point)
        normalized = b"".join(self.words(character)).decode()
        may_combine = (
            unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
            or code_point in _HANGUL_JAMO
        )
        if may_combine or len(normalized) != 1 or normalized == "'":
            self._kinds[code_point] = _CONTEXTUAL
        else:
            is_letter, is_symbol = (
                len(self.words(character + probe)) == 1 for probe in "a!"
            )
            self._kinds[code_point] = (
                _LETTER if is_letter else _SIGN if is_symbol else _DIGIT
            )
            self._normal_forms[code_point] = ord(normalized)

    def are_plain(self, chunks: pa.Array) -> np.ndarray:
        """Return a mask of the chunks whose characters can all be normalized and classified without context."""
        if not self._by_character:
            return np.zeros(len(chunks), bool)
        if self._kinds is None:
            self._kinds, self._normal_forms = (
                np.zeros(sys.maxunicode + 1, dtype) for dtype in (np.uint8, "<u4")
            )
        code_points, offsets = _code_points(chunks)
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            self._learn(code_point)
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(self._kinds[code_points] == _CONTEXTUAL), offsets
                )
            )
            == 0
        )

    def plain_words(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks with a vectorized equivalent of `words`. All chunks must have passed `are_plain`."""
        if not len(chunks):
            return pa.array([], pa.list_(pa.binary()))
        code_points, offsets = _code_points(chunks)
        char_classes = self._kinds[code_points]
        is_word_start = np.r_[
            (char_classes != np.roll(char_classes, 1)) | (char_classes == _DIGIT), True
        ]
        is_word_start[offsets] = True
        word_boundaries = np.flatnonzero(is_word_start)
        data = np.frombuffer(
            self._normal_forms[code_points].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        char_byte_offsets = np.flatnonzero(np.r_[data & 0xC0 != 0x80, True])
        list_offsets = np.searchsorted(word_boundaries, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, to_binary_array(data, char_byte_offsets[word_boundaries])
        )
