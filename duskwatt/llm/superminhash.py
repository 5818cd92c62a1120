"""Task-local steps of near-duplicate detection: shingling, signatures and exact Jaccard matching within a block."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from duskwatt.llm.batches import counts_to_offsets, concat_ranges

SLOTS = 256

# The constants of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_UNSET = np.iinfo(np.uint64).max


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if the Jaccard similarity of their `width`-word shingle sets is at least `percent` / 100.

    `miss` bounds the false negative rate: the probability that a pair exactly at the threshold shares no LSH band.
    The rate is much lower for more similar pairs.
    """

    width: int = 5
    percent: int = 80
    miss: float = 1e-5

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that keeps the false negative rate within `miss`."""
        threshold = self.percent / 100
        return max(
            (
                rows
                for rows in range(1, 33)
                if (1 - threshold**rows) ** (SLOTS // rows) <= self.miss
            ),
            default=1,
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array of 64-bit hashes, and the shingle count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]
    word_counts = np.diff(counts_to_offsets(is_word)[tokens.offsets.to_numpy()])

    # Zero-pad each text so that one with fewer than `width` words produces a single shingle of all its words.
    starts = counts_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = hashes * np.uint64(_GAMMA) + padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sets = [
        np.sort(hashes[start : start + count])
        for start, count in zip(starts[:-1], shingle_counts, strict=True)
    ]
    sets = [
        np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        for shingles in sets
    ]
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def compute_signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the SuperMinHash signature (Ertl, 2017) of each set as a row of `SLOTS` values.

    Each element seeds its own random permutation of the slots and generates the candidate value `rank + fraction` for
    the slot at each rank. Each slot keeps the minimum. An element has one slot per rank, so slots are negatively
    correlated and estimates have lower variance than with independent hashes. All sets are processed rank by rank, and
    a set stops once its slots are filled, because later ranks cannot yield smaller values. Most elements of a large
    set therefore generate only one candidate.
    """
    signatures = np.full((len(sizes), SLOTS), _UNSET)
    set_indices, seeds = np.repeat(np.arange(len(sizes)), sizes), _mix_hash(elements)

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's Fisher-Yates swap index and candidate value for this rank."""
        random_bits = _mix_hash(seeds + np.uint64(_GAMMA * (rank + 1) % 2**64))
        swap_indices = rank + (
            ((random_bits >> 32) * np.uint64(SLOTS - rank)) >> 32
        ).astype(np.int64)
        return swap_indices, (random_bits & np.uint64(0xFFFFFFFF)) + np.uint64(
            rank << 32
        )

    def update_signatures(slots: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Update the slot minimums and return a mask of the elements whose sets still have unfilled slots."""
        np.minimum.at(signatures.ravel(), set_indices * SLOTS + slots, candidates)
        active = np.zeros(len(sizes), bool)
        active[set_indices] = True
        active[active] = signatures[active].max(axis=1) == _UNSET
        return active[set_indices]

    # Rank 0 needs no permutation table. It fills every slot of a long text, so no table is allocated for its elements.
    swap_indices, candidates = draw_candidates(0)
    active = update_signatures(swap_indices, candidates)
    permutations = np.tile(np.arange(SLOTS, dtype=np.uint8), active.sum())
    permutation_offsets = (np.cumsum(active) - 1) * SLOTS
    permutations[(permutation_offsets + swap_indices)[active]] = 0
    for rank in range(1, SLOTS):
        set_indices, seeds, permutation_offsets = (
            set_indices[active],
            seeds[active],
            permutation_offsets[active],
        )
        if not len(set_indices):
            break
        swap_indices, candidates = draw_candidates(rank)
        active = update_signatures(
            permutations[permutation_offsets + swap_indices], candidates
        )
        permutations[permutation_offsets + swap_indices] = permutations[
            permutation_offsets + rank
        ]
    return signatures


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Compute each signature's LSH bucket keys by hashing every band of `band_rows` slots with its band number."""
    band_count = SLOTS // band_rows
    keys = _mix_hash(np.arange(1, band_count + 1, dtype=np.uint64))
    for row in range(band_rows):
        keys = _mix_hash(keys + signatures[:, row : band_count * band_rows : band_rows])
    return keys.view(np.int64)


class _ShingleSets:
    """A collection of non-empty sets that supports vectorized one-to-many intersection counts."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self._codes = pa.array(elements).dictionary_encode().indices.to_numpy()
        self._marked = np.zeros(len(elements), bool)
        self._offsets = counts_to_offsets(sizes)
        self.sizes = sizes

    def shared(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        query_codes = self._codes[self._offsets[index] : self._offsets[index + 1]]
        sizes = self.sizes[other_indices]
        self._marked[query_codes] = True
        hits = self._marked[
            self._codes[concat_ranges(self._offsets[other_indices], sizes)]
        ]
        self._marked[query_codes] = False
        return np.add.reduceat(hits, counts_to_offsets(sizes)[:-1], dtype=np.int64)


def link_block(texts: pa.Table, similarity: Similarity) -> pa.Table:
    """Run union-find on a bounded block of texts and return each `node` with its group's most central member as `root`.

    Groups are initialized from `component`. Two texts are compared on their full shingle sets if they share one of
    their `buckets` and are not already in the same group. If the input spans two different `block`s, only cross-block
    pairs are compared.
    """
    texts = texts.sort_by([("centrality", "descending"), ("node", "ascending")])
    bucket_lists = texts["buckets"].combine_chunks()
    buckets = _ShingleSets(
        bucket_lists.flatten().to_numpy(), bucket_lists.value_lengths().to_numpy()
    )
    shingles = _ShingleSets(
        *shingle_sets(texts["text"].combine_chunks(), similarity.width)
    )
    sizes = shingles.sizes
    percent = similarity.percent
    group_ids = texts["component"].to_numpy().copy()
    block_ids = texts["block"].to_numpy()
    if (block_ids == block_ids[0]).all():
        block_ids = np.arange(len(block_ids))

    for i in range(len(group_ids) - 1):
        candidates = (
            i
            + 1
            + np.flatnonzero(
                (group_ids[i + 1 :] != group_ids[i])
                & (block_ids[i + 1 :] != block_ids[i])
            )
        )
        candidates = candidates[
            100 * np.minimum(sizes[candidates], sizes[i])
            >= percent * np.maximum(sizes[candidates], sizes[i])
        ]
        if len(candidates):
            candidates = candidates[buckets.shared(i, candidates) > 0]
            overlap_sizes = shingles.shared(i, candidates)
            matches = candidates[
                100 * overlap_sizes
                >= percent * (sizes[i] + sizes[candidates] - overlap_sizes)
            ]
            group_ids[np.isin(group_ids, group_ids[matches])] = group_ids[i]

    _, root_indices, group_indices = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    return pa.table(
        {"node": texts["node"], "root": texts["node"].take(root_indices[group_indices])}
    )
