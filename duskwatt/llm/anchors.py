"""Content-based suffix partitioning that co-locates equal strings at any offset (minimizers; Roberts et al., 2004).

The anchor of a `length`-byte window is the minimum hash of its `k`-byte substrings. Equal windows have equal
anchors. Adjacent windows usually do too, so a run of them can be shuffled as one short span of text.
"""

from collections.abc import Iterator

import numpy as np

from duskwatt.llm.batches import concat_ranges

_BYTE_HASHES = np.random.PCG64(0).random_raw(256)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT_BYTES = 1 << 15
_NO_WINDOW = np.uint64(0)


def _doubling_shifts(span: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one position to `span` positions by repeated doubling."""
    covered = 1
    while covered < span:
        yield (shift := min(covered, span - covered))
        covered += shift


def ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return a non-zero hash of the `size` bytes at each position. Collisions affect performance, not correctness."""
    hashes = _BYTE_HASHES.take(data)
    for step, shift in enumerate(_doubling_shifts(size)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(_BASE, 1 << step, 2**64)) + hashes[shift:]
        )
    return hashes | np.uint64(1)


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    for shift in _doubling_shifts(span):
        values = reducer(values[:-shift], values[shift:])
    return values


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, k: int
) -> Iterator[tuple]:
    """Yield each bounded segment's start, k-gram hashes and anchors, masking windows that cross a text boundary."""
    for segment_start in range(0, len(data) - length + 1, _SEGMENT_BYTES):
        hashes = ngram_hashes(
            data[segment_start : segment_start + _SEGMENT_BYTES + length - 1], k
        )
        anchors = _sliding_reduce(np.minimum, hashes, length - k + 1).copy()
        first, last = np.searchsorted(
            offsets, [segment_start, segment_start + _SEGMENT_BYTES + length]
        )
        for boundary in offsets[first:last] - segment_start:
            anchors[max(boundary - length + 1, 0) : boundary] = _NO_WINDOW
        yield segment_start, hashes, anchors


def find_text_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, anchor) pairs and whether each anchor occurs more than once in its text."""
    positions = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    for segment_start, hashes, anchors in _iter_segments(data, offsets, length, k):
        indices = np.flatnonzero(
            hashes
            == _sliding_reduce(np.maximum, np.pad(anchors, length - k), length - k + 1)
        )
        positions.append(segment_start + indices)
        values.append(hashes[indices])
    positions, unique_indices = np.unique(np.concatenate(positions), return_index=True)
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    values = np.concatenate(values)[unique_indices]
    order = np.lexsort((values, text_ids))
    text_ids, values = text_ids[order], values[order]
    group_starts = np.flatnonzero(
        (np.diff(text_ids, prepend=-1) != 0)
        | (np.diff(values, prepend=_NO_WINDOW) != 0)
    )
    return (
        text_ids[group_starts],
        values[group_starts].view(np.int64),
        np.diff(group_starts, append=len(text_ids)) > 1,
    )


def find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    k: int,
    target_anchors: np.ndarray,
) -> tuple:
    """Return the offset in `data`, size and anchor of each run of windows that share an anchor in `target_anchors`.

    Only periodic text has runs of more windows than can contain one k-gram. Those are split to keep spans short.
    """
    starts = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    previous = _NO_WINDOW
    for segment_start, _, anchors in _iter_segments(data, offsets, length, k):
        changes = np.flatnonzero(np.diff(anchors, prepend=previous))
        starts.append(segment_start + changes)
        values.append(anchors[changes])
        previous = anchors[-1]
    starts = np.concatenate(starts)
    values = np.concatenate(values).view(np.int64)
    run_lengths = np.diff(starts, append=len(data) - length + 1)

    max_windows = length - k + 1
    splits = np.where(
        np.isin(values, target_anchors), -(-run_lengths // max_windows), 0
    )
    run = np.repeat(np.arange(len(splits)), splits)
    shifts = concat_ranges(np.zeros_like(splits), splits) * max_windows
    return (
        starts[run] + shifts,
        np.minimum(run_lengths[run] - shifts, max_windows) + length - 1,
        values[run],
    )
