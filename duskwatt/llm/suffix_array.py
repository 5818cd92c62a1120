"""Find maximal repeats in one shard with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from duskwatt.llm.anchors import ngram_hashes
from duskwatt.llm.batches import flatten_bytes, concat_ranges

_SUFFIX_BATCH_SIZE = 20_000


def left_diverse_intervals(
    lcp: Sequence[int], left_symbols: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield `(first, end, length)` for each maximal repeat.

    `lcp[i]` is the longest common prefix (LCP) length of sorted suffixes i and i + 1, and `left_symbols[i]` is the
    symbol before suffix i. An interval's substring is always right-maximal. It is also left-maximal unless all its
    suffixes are preceded by the same symbol.
    """
    change_counts = np.cumsum(
        np.diff(left_symbols, prepend=left_symbols[:1]) != 0
    ).tolist()
    stack = [(0, 0)]
    for last, prefix_length in enumerate([*lcp, 0]):
        first = last
        while prefix_length < stack[-1][0]:
            length, first = stack.pop()
            if change_counts[last] > change_counts[first]:
                yield first, last + 1, length
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, first))


def _build_suffix_array(
    suffixes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array. Each row of bytes in `suffixes` must be longer than its `sizes` entry."""
    suffixes[np.arange(suffixes.shape[1]) >= sizes[:, None]] = 0
    order = np.lexsort((sizes, suffixes.view(f"S{suffixes.shape[1]}").ravel()))
    suffixes, sizes = suffixes[order], sizes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    return order, np.minimum(
        mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1])
    )


def _suffix_batches(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> Iterator[np.ndarray]:
    """Yield the offsets of suffixes with a duplicate prefix hash, in bounded batches that keep equal hashes together."""
    prefix_hashes = ngram_hashes(data, prefix_length)[starts]
    order = np.argsort(prefix_hashes)
    equals_next = np.diff(prefix_hashes[order]) == 0
    order = order[np.r_[equals_next, False] | np.r_[False, equals_next]]
    prefix_hashes = prefix_hashes[order]
    batch_starts = np.unique(
        np.searchsorted(prefix_hashes, prefix_hashes[::_SUFFIX_BATCH_SIZE])
    )
    for low, high in pairwise([*batch_starts, len(order)]):
        yield starts[order[low:high]]


def _drop_nested_repeats(repeats: np.ndarray) -> np.ndarray:
    """Drop occurrences contained in another. Each column of `repeats` is a `(start, length)` pair."""
    repeats = repeats[:, np.lexsort((-repeats[1], repeats[0]))]
    return repeats[
        :, np.diff(np.maximum.accumulate(repeats.sum(axis=0)), prepend=0) > 0
    ]


def find_maximal_repeats(texts: pa.Table, min_length: int, nested: bool) -> pa.Table:
    """Find all occurrences of maximal repeats of at least `min_length` bytes in short, distinct texts.

    `texts` has `key`, `bytes` (at least `min_length` long) and the number of `copies`. The result has `key`, `start`,
    `length` and `group`, a digest of the repeated substring. If `nested` is false, occurrences contained in another
    are omitted.
    """
    data, offsets = flatten_bytes(texts["bytes"].combine_chunks())
    sizes = np.diff(offsets)
    # A duplicate text adds just one maximal repeat, the whole text, so only its longest suffix is added again.
    suffixes = np.r_[
        concat_ranges(offsets[:-1], sizes - min_length + 1),
        offsets[:-1][texts["copies"].to_numpy() > 1],
    ]
    windows = sliding_window_view(np.pad(data, (0, sizes.max())), sizes.max() + 1)

    results = [np.empty((2, 0), np.int64)]
    for starts in _suffix_batches(data, suffixes, min_length):
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        order, lcp = _build_suffix_array(
            windows[starts], offsets[text_indices + 1] - starts
        )
        # Use a unique sentinel as the preceding symbol for each suffix at the start of a text.
        left_symbols = np.where(
            starts == offsets[text_indices],
            256 + np.arange(len(starts)),
            data[starts - 1],
        )
        intervals = left_diverse_intervals(
            np.where(lcp < min_length, 0, lcp).tolist(), left_symbols[order]
        )
        first, end, lengths = np.array(list(intervals), np.int64).reshape(-1, 3).T
        occurrences = np.stack(
            [
                starts[order][concat_ranges(first, end - first)],
                np.repeat(lengths, end - first),
            ]
        )
        results.append(occurrences if nested else _drop_nested_repeats(occurrences))

    positions, lengths = (
        np.unique(np.hstack(results), axis=1)
        if nested
        else _drop_nested_repeats(np.hstack(results))
    )
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    digests = [
        sha256(data[pos : pos + size]).digest()[:16]
        for pos, size in zip(positions.tolist(), lengths.tolist())
    ]
    columns = {
        "start": positions - offsets[text_indices],
        "length": lengths,
        "group": pa.array(digests, pa.binary()),
    }
    return pa.table({"key": texts["key"].take(text_indices), **columns})
