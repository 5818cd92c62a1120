"""Near-duplicate detection with SuperMinHash: signatures, LSH banding, exact Jaccard verification and union-find.

Text is split on ASCII whitespace, with A-Z lowercased. Texts that share an LSH bucket are candidates. Every candidate
pair is verified, pruned by an exact bound or already connected, without ever enumerating the pairs:

1. Identical texts are deduplicated, and texts that share no bucket are never shuffled.
2. Candidates are grouped into families by the minimum node id in their buckets. Each family is partitioned into blocks
   of bounded size, which tasks verify independently. The roots of a large family's blocks are then regrouped into
   blocks and compared again, so a large cluster of near duplicates takes linear work.
3. In a bucket that still has several components, texts outside the largest one (flagged `stray`) are compared with
   the rest, block by block.
4. Skewed buckets with more than one block of such texts, typically caused by a shared template, are processed last.
   Each of their texts is pruned before comparison if it shares too few shingles with other components to match.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.llm.batches import map_slices, counts_to_offsets
from duskwatt.llm.bloom import BloomFilter, bloom_anti_join
from duskwatt.llm.columns import content_key, select_id_and_text, null_to_empty
from duskwatt.llm.superminhash import (
    Similarity,
    band_keys,
    link_block,
    shingle_sets,
    compute_signatures,
)
from duskwatt.operators.graph import connected_components
from duskwatt.operators.joins import (
    SALTS,
    salted_join,
    collect_salts,
    splittable_join,
    union_all,
)
from duskwatt.sources.scratch import materialize, materialize_counted

BLOCK_SHINGLES = 400_000

# Fixed overhead added to each text's shingle count when sizing blocks. It bounds the number of texts per block.
_TEXT_WEIGHT = 1000


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_bands(batch: pa.RecordBatch) -> dict:
        shingles, sizes = shingle_sets(batch["text"], similarity.width)
        keys = band_keys(compute_signatures(shingles, sizes), similarity.band_rows)
        return {
            "n_shingles": sizes,
            "bands": [
                bands if size else [] for bands, size in zip(keys, sizes, strict=True)
            ],
        }

    keyed = select_id_and_text(docs).withColumn("text_key", content_key("text"))
    signatures = map_slices(
        keyed,
        "text",
        compute_bands,
        "doc_id long, text_key binary, n_shingles long, bands array<long>",
    )
    return signatures.withColumn("row", F.monotonically_increasing_id())


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _TEXT_WEIGHT)


def _assign_blocks(
    texts: DataFrame, keys: list[str], seed: int, block_shingles: int
) -> DataFrame:
    """Assign each text a `block` by hash-partitioning each key's texts into `parts` blocks, based on total weight."""
    num_blocks = F.ceil(_total_weight() / block_shingles).alias("parts")
    with_block_counts = salted_join(
        texts.drop("parts"),
        texts.groupBy(*keys).agg(num_blocks, collect_salts("node")),
        keys,
        "node",
    )
    return with_block_counts.withColumn(
        "block",
        F.xxhash64(*keys, F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts"))),
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return the texts that share `buckets`, with their `family` and `centrality` (the total size of those buckets)."""
    members = texts.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("node").alias("least"))
        .filter("size > 1")
    )
    memberships = splittable_join(members, shared_buckets, ["bucket"])
    per_text = memberships.groupBy("node").agg(
        F.min("least").alias("family"),
        F.sum("size").alias("centrality"),
        F.collect_set("bucket").alias("buckets"),
    )
    return per_text.join(texts.select("node", "text_key", "n_shingles"), "node")


def _verified(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    def verify_tile(texts: pa.Table) -> pa.Table:
        return link_block(texts, similarity)

    texts = tiles.select(
        "tile", "block", "node", "component", "centrality", "buckets", "text"
    )
    return texts.groupBy("tile").applyInArrow(verify_tile, "node long, root long")


def _link_within_families(
    corpus: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return (`node`, `root`) edges, found first within blocks and then among the roots of each family's blocks."""
    edges_by_level = []
    blocks = corpus
    prev_num_roots = None
    for level in count(1):
        tiles = blocks.withColumns({"tile": F.col("block"), "component": F.col("node")})
        edges_by_level.append(materialize(_verified(tiles, similarity)))
        split_families = blocks.filter("parts > 1")
        roots, num_roots = materialize_counted(
            split_families.join(
                edges_by_level[-1].filter("node = root"), "node", "semi"
            )
        )
        if not num_roots or (prev_num_roots and 2 * num_roots > prev_num_roots):
            return union_all(edges_by_level).filter("node != root")
        blocks = _assign_blocks(roots, ["family"], level, block_shingles)
        prev_num_roots = num_roots


def _find_unresolved_memberships(labelled: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per `node` in each `bucket` that may contain an edge between components.

    `stray` flags texts outside the bucket's largest component, `crowded` flags buckets with more than one block of
    such texts, and `shortest` is the minimum shingle count in the bucket.
    """
    members = labelled.select("*", F.explode("buckets").alias("bucket")).drop("buckets")
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("centrality").alias("centrality"),
        _total_weight().alias("weight"),
        F.min("n_shingles").alias("shortest"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    largest = F.max(F.struct("centrality", "component", "weight"))
    unresolved_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            largest["component"].alias("largest"),
            (F.sum("weight") - largest["weight"] > block_shingles).alias("crowded"),
            F.min("shortest").alias("shortest"),
            ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
        )
        .filter("is_open")
    )
    memberships = splittable_join(members, unresolved_buckets, ["bucket"]).withColumn(
        "stray", F.col("component") != F.col("largest")
    )
    return memberships.select(
        "node", "family", "n_shingles", "bucket", "stray", "crowded", "shortest"
    )


def _prune_by_shingle_overlap(
    memberships: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the memberships of `texts` that share enough shingles with other components to possibly match one.

    A text's overlap with any one candidate is at most its overlap with all of them combined, and no candidate is
    shorter than the bucket's shortest text. This gives an upper bound on Jaccard similarity, so no match is lost.
    """
    width = similarity.width
    percent = similarity.percent

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        shingles, sizes = shingle_sets(batch["text"], width)
        return {
            "shingles": pa.ListArray.from_arrays(
                counts_to_offsets(sizes), shingles.view("int64")
            )
        }

    text_shingles = materialize(
        map_slices(
            texts,
            "text",
            compute_shingles,
            "node long, component long, shingles array<long>",
        )
    )
    occurrences = text_shingles.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("several")
    )
    shared_shingles = splittable_join(
        occurrences, materialize(shingle_stats.filter("several")), ["shingle"], "semi"
    )
    with_overlap = memberships.join(
        shared_shingles.groupBy("node").agg(F.count("*").alias("common")), "node"
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("shortest") - F.col("common"), F.lit(0)
    )
    return with_overlap.filter(100 * F.col("common") >= percent * min_union_size)


def _build_comparison_tiles(memberships: DataFrame, block_shingles: int) -> DataFrame:
    """Return the `node`s to compare in each `tile`, which pairs a block of `stray` texts with another `block`."""
    per_text = memberships.groupBy("node", "family", "n_shingles")
    nodes = materialize(
        per_text.agg(
            F.bool_or("stray").alias("stray"), F.collect_list("bucket").alias("buckets")
        )
    )
    bucket_blocks = (
        _assign_blocks(nodes, ["family", "stray"], 0, block_shingles)
        .select("node", "block", "stray", F.explode("buckets").alias("bucket"))
        .groupBy("bucket", "block", "stray")
        .agg(F.collect_list(F.struct("node", "block")).alias("texts"))
    )
    probe_blocks = bucket_blocks.filter("stray").select(
        "bucket", F.col("block").alias("guest"), F.col("texts").alias("guests")
    )
    block_pairs = splittable_join(bucket_blocks, probe_blocks, ["bucket"]).filter(
        "NOT stray OR guest <= block"
    )
    tile_members = F.array_distinct(
        F.flatten(F.collect_list(F.concat("texts", "guests")))
    )
    tiles = block_pairs.groupBy("guest", "block").agg(tile_members.alias("texts"))
    return tiles.select(
        F.concat_ws(" ", "guest", "block").alias("tile"), F.inline("texts")
    )


def _merge_components(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each `component` with the id of its merged component. That id is always one of the component's nodes."""
    component_mapping = connected_components(edges.toDF("a", "b")).toDF(
        "component", "whole"
    )
    joined = splittable_join(labelled, component_mapping, ["component"], "left")
    return materialize(
        joined.withColumn("component", F.coalesce("whole", "component")).drop("whole")
    )


def _merge_components_across_tiles(
    components: DataFrame, tiles: DataFrame, corpus: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge components that are connected by a verified match in `tiles`."""
    tiles, num_rows = materialize_counted(splittable_join(tiles, components, ["node"]))
    if not num_rows:
        return components
    node_edges = _verified(
        splittable_join(tiles, corpus.drop("block"), ["node"]), similarity
    ).filter("node != root")
    endpoints = (
        splittable_join(node_edges, components, ["node"])
        .select("component", F.col("root").alias("node"))
        .distinct()
    )
    component_edges = splittable_join(
        endpoints, components.toDF("node", "other"), ["node"]
    ).filter("component != other")
    component_edges, num_rows = materialize_counted(
        component_edges.select("component", "other")
    )
    return _merge_components(components, component_edges) if num_rows else components


def _find_connected_components(
    docs: DataFrame, texts: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return the `component` of each `node` that has a candidate match."""
    candidates, num_rows = materialize_counted(_find_candidates(texts))
    if not num_rows:
        return candidates.select("node", F.col("node").alias("component"))
    keyed = select_id_and_text(docs).select(
        content_key("text").alias("text_key"), "text"
    )
    prefiltered, _ = BloomFilter.of(candidates, "text_key", num_rows).split(
        keyed, "text_key"
    )
    blocks = _assign_blocks(candidates, ["family"], 0, block_shingles)
    corpus = materialize(
        prefiltered.dropDuplicates(["text_key"])
        .join(blocks, "text_key")
        .drop("text_key")
    )

    singletons = corpus.drop("text").withColumn("component", F.col("node"))
    labelled = _merge_components(
        singletons, _link_within_families(corpus, similarity, block_shingles)
    )
    components = labelled.select("node", "component")
    memberships, num_rows = materialize_counted(
        _find_unresolved_memberships(labelled, block_shingles)
    )
    if not num_rows:
        return components
    components = _merge_components_across_tiles(
        components,
        _build_comparison_tiles(memberships.filter("NOT crowded"), block_shingles),
        corpus,
        similarity,
    )
    skewed_memberships = memberships.filter("crowded")
    if skewed_memberships.isEmpty():
        return components
    skewed_texts = corpus.select("node", "text").join(
        components.join(skewed_memberships, "node", "semi"), "node"
    )
    return _merge_components_across_tiles(
        components,
        _build_comparison_tiles(
            _prune_by_shingle_overlap(skewed_memberships, skewed_texts, similarity),
            block_shingles,
        ),
        corpus,
        similarity,
    )


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id`, `kept` and `text_key` for each row.

    `component_id` is the minimum `doc_id` in the row's connected component, and a row is `kept` if the two are equal.
    All rows sharing that id are therefore kept, and a row with a null id is kept only if every id in its component is
    null. A text shorter than the shingle width forms a single shingle. A text with no words matches nothing.
    """
    signatures = materialize(_compute_signatures(docs, similarity))
    texts = materialize(
        signatures.groupBy("text_key").agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("least_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            collect_salts("row"),
        )
    )
    members = _find_connected_components(docs, texts, similarity, block_shingles).join(
        texts.select("node", "least_id"), "node"
    )
    group_ids = members.groupBy("component").agg(
        F.min("least_id").alias("group_id"), collect_salts("node")
    )
    node_groups = salted_join(members, group_ids, ["component"], "node").select(
        "node", "group_id"
    )
    per_text = texts.join(node_groups, "node", "left").select(
        "text_key", "group_id", "least_id", SALTS
    )

    component_id = F.when(
        F.col("n_shingles") > 0, F.coalesce("group_id", "least_id")
    ).otherwise(F.col("doc_id"))
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return salted_join(signatures.drop("bands"), per_text, ["text_key"], "row").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all columns unchanged."""
    doc_id_bytes = null_to_empty("doc_id").cast("binary")
    duplicate_keys = (
        near_duplicates(docs, similarity)
        .filter("NOT kept")
        .select(F.concat("text_key", doc_id_bytes))
    )
    return bloom_anti_join(
        docs, F.concat(content_key(null_to_empty("text")), doc_id_bytes), duplicate_keys
    )
