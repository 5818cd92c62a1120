"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are then placed,
longest first, in the open bin (sequence) with the least remaining capacity that fits them.

Best fit depends only on lengths, so the layout of the whole corpus is computed from a histogram of chunk lengths, with
memory use that depends only on the capacity. Encoded chunks are materialized once and ranked within their length, and
each chunk's position is looked up by rank. Padding is therefore independent of input order and partitioning.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.llm.batches import (
    to_binary_array,
    map_slices,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
)
from duskwatt.llm.bpe import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    Codec,
    broadcast_codec,
)
from duskwatt.llm.columns import select_id_and_text
from duskwatt.sources.scratch import materialize
from duskwatt.sources.tables import estimated_bytes

POOL_TOKENS = 1 << 24

_CUT = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES = f"{_CUT}, sequence_id long, offset long, sequence_tokens long"
_SMALLEST_PARTITION_BYTES = 4 << 20


class CapacitySegmentTree:
    """A segment tree of bins indexed by remaining capacity. Each node stores the maximum in use in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: list[list[range]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._windows[free_space] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2

    def put(self, bins: range, free_space: int) -> None:
        if bins:
            self._windows[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[range, int] | None:
        """Pop the best-fitting run of bins for `length` and return it with its free space, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._windows[free_space].pop()
        self._refresh(free_space)
        return bins, free_space

    def rooms(self) -> list[tuple[int, int]]:
        """Return (first bin, free space per bin) for each run, sorted by first bin."""
        return sorted(
            (bins.start, free_space)
            for free_space, runs in enumerate(self._windows)
            for bins in runs
        )


class BestFitLayout:
    """Best-fit decreasing layout for `counts[length]` chunks of each length. Identically filled bins form one run.

    The best-fitting bin for a chunk remains the best fit for chunks of that length until no more fit, so each length
    adds at most three runs, regardless of its chunk count.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._longer = np.zeros(capacity + 1, np.int64)
        open_bins = CapacitySegmentTree(capacity)
        num_bins = 0
        num_placed = 0
        steps = []
        for length, remaining in sorted(counts.items(), reverse=True):
            self._longer[length] = num_placed
            while remaining:
                new_bins = range(
                    num_bins, num_bins + max(remaining // (capacity // length), 1)
                )
                bins, free_space = open_bins.take_tightest(length) or (
                    new_bins,
                    capacity,
                )
                chunks_per_bin = min(free_space // length, remaining)
                bins_used = min(remaining // chunks_per_bin, len(bins))
                steps.append(
                    (num_placed, bins.start, chunks_per_bin, capacity - free_space)
                )
                open_bins.put(bins[bins_used:], free_space)
                open_bins.put(bins[:bins_used], free_space - chunks_per_bin * length)
                num_bins = max(num_bins, bins.stop)
                num_placed = num_placed + bins_used * chunks_per_bin
                remaining = remaining - bins_used * chunks_per_bin
        self._steps = np.array(steps, np.int64).reshape(-1, 4).T.copy()
        self._run_starts, run_free_space = (
            np.array(open_bins.rooms(), np.int64).reshape(-1, 2).T.copy()
        )
        self._run_tokens = capacity - run_free_space

    def places(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's bin and offset, given its zero-based rank among chunks of the same length."""
        global_ranks = self._longer[lengths] + ranks
        first_rank, first_bin, chunks_per_bin, offset = self._steps[
            :, np.searchsorted(self._steps[0], global_ranks, "right") - 1
        ]
        bin_delta, slot = np.divmod(global_ranks - first_rank, chunks_per_bin)
        return first_bin + bin_delta, offset + slot * lengths

    def tokens_in(self, bins: np.ndarray) -> np.ndarray:
        return self._run_tokens[np.searchsorted(self._run_starts, bins, "right") - 1]


def _rank_within_length(lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each chunk's rank among chunks of the same length. `order` must sort by length first."""
    return np.argsort(order) - np.searchsorted(lengths[order], lengths)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based bin and its offset in that bin. Equal lengths are placed in input order."""
    layout = BestFitLayout(dict(enumerate(np.bincount(lengths).tolist())), capacity)
    return layout.places(
        lengths, _rank_within_length(lengths, np.argsort(lengths, kind="stable"))
    )


def _encode_chunks(
    rows: pa.RecordBatch, codec: Codec, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = codec.encode(rows["text"])
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id), counts_to_offsets(lengths)
            ),
            "part": rows["part"].take(doc_indices),
        }
    )


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    pool, num_tokens = [], 0
    for batch in batches:
        pool.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= pool_tokens:
            yield pa.Table.from_batches(pool)
            pool, num_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)


def _rank_chunks(pools: Iterable[pa.Table], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add each chunk's `rank` among the task's chunks of the same length, independent of row order within a pool."""
    prior_counts = np.zeros(capacity + 1, np.int64)
    for pool in pools:
        lengths = pool["length"].to_numpy()
        order = pc.sort_indices(
            pool, [(name, "ascending") for name in ("length", "doc_id", "start")]
        ).to_numpy()
        yield from pool.append_column(
            "rank",
            pa.array(prior_counts[lengths] + _rank_within_length(lengths, order)),
        ).to_batches()
        prior_counts += np.bincount(lengths, minlength=capacity + 1)


def _assign_chunk_positions(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign positions in the global layout to materialized chunks that are ranked within their partition (`part`)."""
    preceding_partitions = (
        Window.partitionBy("length")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offset = F.zeroifnull(F.sum("count").over(preceding_partitions))
    counts = materialize(
        chunks.groupBy("part", "length").count().withColumn("earlier", rank_offset)
    )
    totals = dict(counts.groupBy("length").sum("count").collect())
    layout = chunks.sparkSession.sparkContext.broadcast(BestFitLayout(totals, capacity))

    def assign_positions(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        bins, offsets = layout.value.places(
            rows["length"].to_numpy(), rows["rank"].to_numpy()
        )
        return {
            "sequence_id": bins,
            "offset": offsets,
            "sequence_tokens": layout.value.tokens_in(bins),
        }

    ranked = chunks.join(counts, ["part", "length"]).withColumn(
        "rank", F.col("earlier") + F.col("rank")
    )
    return map_slices(ranked, "ids", assign_positions, _PIECES)


def _coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle, since each partition costs a task and a count per length."""
    size_bytes = estimated_bytes(docs)
    return (
        docs
        if size_bytes is None
        else docs.coalesce(min(size_bytes // _SMALLEST_PARTITION_BYTES + 1, 2**31 - 1))
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer: str | None = None,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the tokens into sequences of at most `capacity` tokens.

    Returns one row per chunk: `doc_id`, `start` in the document, `length`, `doc_tokens`, `ids`, `sequence_id`, `offset`
    in the sequence, and `sequence_tokens`. Sequences are numbered from 0. A null or empty text encodes to just
    `end_id`. Every row is packed, including those with a null or duplicate `doc_id`. Each task ranks chunks in buffers
    of about `pool_tokens` tokens, which bounds its memory use without affecting packing efficiency.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    codec = broadcast_codec(docs.sparkSession.sparkContext, tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _encode_chunks(rows, codec.value, capacity, end_id)
            for rows in iter_slices(batches, "text", ENCODING_SLICE_BYTES)
        )
        return _rank_chunks(_iter_pools(chunks, pool_tokens), capacity)

    texts = select_id_and_text(_coalesce_small_partitions(docs)).withColumn(
        "part", F.spark_partition_id()
    )
    return _assign_chunk_positions(
        materialize(texts.mapInArrow(encode, f"{_CUT}, part int, rank long")), capacity
    )


def padding_length(token_count_col: str, capacity: int = 2048) -> Column:
    """Return the padding needed to reach `capacity`. Power-of-two lengths are valid batch shapes and get none."""
    return (
        F.when(F.bit_count(token_count_col) == 1, 0)
        .otherwise(capacity - F.col(token_count_col))
        .cast("long")
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, padded `ids` and `boundaries` (chunk start offsets)."""
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    size_bytes = (
        F.col("n_tokens") + padding_length("n_tokens", capacity)
    ) * TOKEN_ID_DTYPE.itemsize
    padded = F.call_function(
        "rpad",
        ids,
        size_bytes.cast("int"),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        F.col("pieces.offset").alias("boundaries"),
    )


def build_chunk_manifest(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Return each chunk's metadata, with a checksum in place of its token ids and its sequence's padding length."""
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        padding_length("sequence_tokens", capacity).alias("sequence_padding"),
    )
