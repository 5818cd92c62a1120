"""Detect repeated substrings with a suffix array sharded across the cluster.

A repeat of `min_length` bytes only involves suffixes that start with the same `min_length` bytes. Suffixes are
therefore partitioned by the anchor of that window (see `anchors`), and each shard is sorted and scanned independently:

1. Count anchors across the corpus. Suffixes whose anchor occurs only once cannot start a repeat and are not shuffled.
2. Shuffle the remaining suffixes as deduplicated anchor runs (consecutive windows that share an anchor).
3. Find the maximal repeats and all their occurrences in each shard's enhanced suffix array (see `suffix_array`).
4. Repartition skewed anchors, which have too many distinct runs for one task, using longer seeds. Once the seed is as
   long as the window, each anchor has a single distinct run, so the recursion terminates without truncating results.

Texts are processed as UTF-8 bytes, null is treated as empty, and a repeat never spans rows. Each row counts as a
separate occurrence, including duplicate rows and rows without an id.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.llm.anchors import find_anchor_runs, find_text_anchors
from duskwatt.llm.batches import to_list_array, flatten_bytes, map_slices
from duskwatt.llm.bloom import BloomFilter
from duskwatt.llm.columns import content_key, select_id_and_text
from duskwatt.llm.suffix_array import find_maximal_repeats
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.sources.scratch import materialize, materialize_counted

RUNS_PER_ANCHOR = 10_000

_RUNS_PER_SHARD = 1000
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _Search:
    length: int
    seed: int
    nested: bool
    stretches_per_anchor: int

    def finer(self) -> "_Search":
        return replace(self, seed=self.length - (self.length - self.seed) // 4)


def _compute_anchors(texts: DataFrame, search: _Search) -> DataFrame:
    min_length = search.length
    seed_length = search.seed

    def compute_batch_anchors(rows: pa.RecordBatch) -> dict:
        data, offsets = flatten_bytes(rows["bytes"])
        text_indices, anchor_hashes, is_repeated = find_text_anchors(
            data, offsets, min_length, seed_length
        )
        anchors = pa.StructArray.from_arrays(
            [anchor_hashes, is_repeated], ["anchor", "twice"]
        )
        return {
            "size": np.diff(offsets),
            "anchors": to_list_array(anchors, text_indices, len(rows)),
        }

    schema = "key binary, copies long, size long, anchors array<struct<anchor: long, twice: boolean>>"
    return map_slices(
        texts.select("key", "copies", "bytes"), "bytes", compute_batch_anchors, schema
    )


def _find_shared_anchors(text_anchors: DataFrame) -> DataFrame:
    """Return each text's `anchors` that recur within it or in a different text, omitting texts that have none."""
    exploded = text_anchors.select(
        F.xxhash64("key").alias("holder"), "key", F.inline("anchors")
    )
    is_shared = (F.min("holder") != F.max("holder")) | F.bool_or("twice")
    shared, count = materialize_counted(
        exploded.groupBy("anchor").agg(is_shared.alias("shared")).filter("shared")
    )
    candidates, _ = BloomFilter.of(shared, "anchor", count).split(
        exploded.select("key", "anchor"), "anchor"
    )
    matched = splittable_join(candidates, shared, ["anchor"], "semi")
    return matched.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))


def _extract_anchor_runs(texts: DataFrame, search: _Search) -> DataFrame:
    """Extract the runs of each text's `anchors`, with their content `key`, `parent` text and byte offset (`place`)."""
    min_length = search.length
    seed_length = search.seed

    def extract_runs(rows: pa.RecordBatch) -> dict:
        data, offsets = flatten_bytes(rows["bytes"])
        starts, sizes, anchors = find_anchor_runs(
            data, offsets, min_length, seed_length, rows["anchors"].flatten().to_numpy()
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        raw = data.tobytes()
        run_bytes = [
            raw[start:end]
            for start, end in zip(
                starts.tolist(), (starts + sizes).tolist(), strict=True
            )
        ]
        return {
            "parent": rows["key"].take(text_indices),
            "place": starts - offsets[text_indices],
            "anchor": anchors,
            "bytes": run_bytes,
        }

    runs = map_slices(
        texts,
        "bytes",
        extract_runs,
        "parent binary, place long, anchor long, bytes binary",
    )
    return runs.withColumn("key", content_key("bytes"))


def _scan_anchor_runs(runs: DataFrame, run_count: int, search: _Search) -> DataFrame:
    """Deduplicate the anchor runs and find the repeat occurrences within them."""
    min_length, nested = search.length, search.nested

    def scan_shard(shard: pa.Table) -> pa.Table:
        return find_maximal_repeats(shard, min_length, nested)

    distinct_runs = runs.groupBy("key").agg(
        F.first("anchor").alias("anchor"),
        F.first("bytes").alias("bytes"),
        F.count("*").alias("copies"),
    )
    skewed_results = []
    if search.seed < min_length and run_count > search.stretches_per_anchor:
        anchor_loads = runs.groupBy("anchor").agg(F.count_distinct("key").alias("load"))
        skewed, skewed_count = materialize_counted(
            anchor_loads.filter(F.col("load") > search.stretches_per_anchor)
        )
        if skewed_count:
            runs_with_load = materialize(
                splittable_join(distinct_runs, skewed, ["anchor"], "left")
            )
            skewed_results.append(
                _find_occurrences(
                    runs_with_load.filter("load IS NOT NULL"), search.finer()
                )
            )
            distinct_runs = runs_with_load.filter("load IS NULL")
    shard_id = F.pmod(F.xxhash64("anchor"), F.lit(run_count // _RUNS_PER_SHARD + 1))
    shards = distinct_runs.select(
        shard_id.alias("shard"), "key", "bytes", "copies"
    ).groupBy("shard")
    return union_all(
        [
            shards.applyInArrow(
                scan_shard, "key binary, start long, length long, group binary"
            ),
            *skewed_results,
        ]
    )


def _find_occurrences(texts: DataFrame, search: _Search) -> DataFrame:
    """Return each repeat occurrence's `key`, `start`, `length` and `group`, counting each input row `copies` times."""
    text_anchors = materialize(_compute_anchors(texts, search))
    exact_duplicates = (
        text_anchors.filter(F.col("size") >= search.length)
        .groupBy("key", F.col("size").alias("length"))
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select(
            "key",
            F.lit(0).cast("long").alias("start"),
            "length",
            F.col("key").alias("group"),
        )
    )
    shared_anchors, count = materialize_counted(_find_shared_anchors(text_anchors))
    if not count:
        return exact_duplicates
    candidates, _ = BloomFilter.of(shared_anchors, "key", count).split(
        texts.select("key", "bytes"), "key"
    )
    runs, count = materialize_counted(
        _extract_anchor_runs(
            candidates.dropDuplicates(["key"]).join(shared_anchors, "key"), search
        )
    )
    occurrences = splittable_join(
        runs.select("parent", "place", "key"),
        _scan_anchor_runs(runs, count, search),
        ["key"],
    )
    return exact_duplicates.union(
        occurrences.select("parent", F.col("place") + F.col("start"), "length", "group")
    )


def _key_by_content(docs: DataFrame) -> DataFrame:
    text_bytes = F.col("text").cast("binary")
    return select_id_and_text(docs).select(
        "doc_id", content_key(text_bytes).alias("key"), text_bytes.alias("bytes")
    )


def _search_repeats(
    keyed_docs: DataFrame, min_length: int, nested: bool, runs_per_anchor: int
) -> DataFrame:
    if min_length < 2:
        raise ValueError("A repeat must be at least two bytes long")
    search = _Search(min_length, max(min_length * 8 // 25, 1), nested, runs_per_anchor)
    return _find_occurrences(
        keyed_docs.withColumn("copies", F.lit(1).cast("long")), search
    )


def _merge_split_groups(occurrences: DataFrame) -> DataFrame:
    """Merge groups that were split at anchor run boundaries, identified by the same overlap in every occurrence."""
    origins = occurrences.groupBy("group").agg(
        F.min(F.struct("key", "start"))["start"].alias("origin")
    )
    shifted = splittable_join(occurrences, origins, ["group"]).withColumn(
        "shift", F.col("start") - F.col("origin")
    )
    shifted = materialize(shifted.drop("start"))
    fingerprint = F.struct(
        F.count("*"),
        F.bit_xor(F.xxhash64("key", "shift")),
        F.bit_xor(F.xxhash64("shift", "key")),
    )
    fragments = shifted.groupBy("group", "origin", "length").agg(
        fingerprint.alias("pattern")
    )

    window = Window.partitionBy("pattern").orderBy("origin", "length")
    end = F.col("origin") + F.col("length")
    after_gap = F.col("origin") > F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = fragments.withColumn("after_gap", after_gap).withColumn(
        "chain", F.count_if("after_gap").over(window)
    )
    merged_groups = chains.groupBy("pattern", "chain").agg(
        F.min("group").alias("group"),
        F.min("origin").alias("origin"),
        (F.max(end) - F.min("origin")).alias("length"),
    )
    merged_occurrences = splittable_join(
        shifted.select("group", "key", "shift"), merged_groups, ["group"]
    )
    return merged_occurrences.select(
        "key", (F.col("origin") + F.col("shift")).alias("start"), "length", "group"
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 200, runs_per_anchor: int = RUNS_PER_ANCHOR
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat, with its `group` id, `length`, `doc_id` and `start`.

    A group contains all occurrences of a substring that cannot be extended in either direction without losing one.
    The exception is a repeat that overlaps a more frequent passage: that passage forms its own group, and the repeat
    may end there. Reporting such passages again inside every longer repeat would take space quadratic in their length.
    """
    keyed_docs = _key_by_content(docs)
    repeats = _merge_split_groups(
        materialize(
            _search_repeats(keyed_docs, min_length, True, runs_per_anchor).distinct()
        )
    )
    return splittable_join(keyed_docs.drop("bytes"), repeats, ["key"]).select(
        "group", "length", "doc_id", "start"
    )


def _remove_spans(rows: pa.RecordBatch) -> dict:
    """Merge each text's sorted `repeats` into disjoint, non-adjacent `spans` and keep the bytes outside them."""
    all_spans, cleaned_texts = [], []
    for text, repeats in zip(rows["bytes"].to_pylist(), rows["repeats"], strict=True):
        starts, ends = (field.to_numpy() for field in repeats.values.flatten())
        ends = np.maximum.accumulate(ends)
        is_span_start = starts > np.r_[-1, ends][:-1]
        starts, ends = (
            starts[is_span_start].tolist(),
            ends[np.roll(is_span_start, -1)].tolist(),
        )
        all_spans.append(list(zip(starts, ends, strict=True)))
        cleaned_texts.append(
            b"".join(
                text[low:high]
                for low, high in zip([0, *ends], [*starts, len(text)], strict=True)
            )
        )
    return {"spans": all_spans, "kept": cleaned_texts}


def remove_repeats(
    docs: DataFrame, min_length: int = 200, runs_per_anchor: int = RUNS_PER_ANCHOR
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs elsewhere, in the same row or another.

    All occurrences are removed, including the first, and they may overlap. Each output row has `doc_id`, `n_bytes`,
    the removed `spans` and the `kept` bytes. A span may end inside a multibyte character; use
    `make_valid_utf8(string(kept))` to convert back to text. Rows without a repeat are not shuffled.
    """
    keyed_docs = _key_by_content(docs)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    grouped = _search_repeats(keyed_docs, min_length, False, runs_per_anchor).groupBy(
        "key"
    )
    repeats, count = materialize_counted(
        grouped.agg(F.sort_array(F.collect_list(span)).alias("repeats"))
    )

    docs_with_size = keyed_docs.withColumn("n_bytes", F.length("bytes").cast("long"))
    candidates, unchanged = BloomFilter.of(repeats, "key", count).split(
        docs_with_size, "key"
    )
    no_spans = F.array().cast(_SPANS_TYPE)
    joined = splittable_join(candidates, repeats, ["key"], "left").withColumn(
        "repeats", F.coalesce("repeats", no_spans)
    )
    cleaned = map_slices(
        joined,
        "bytes",
        _remove_spans,
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )
    return cleaned.union(unchanged.select("doc_id", "n_bytes", no_spans, "bytes"))
