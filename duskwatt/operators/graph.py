"""Connected components and multi-source shortest paths for graphs with long chains and high-degree nodes.

Propagating labels one edge per Spark job would take as many jobs as the longest street has lights. Instead,
each task solves its chunk of edges locally, and Spark only reconciles nodes shared between chunks. Every
iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from duskwatt.operators import graph_chunks
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.operators.ordering import min_row_per_key
from duskwatt.sources.scratch import materialize, materialize_counted

EDGES_PER_CHUNK = 2_000_000

_LABEL_COLUMNS = ["hops", "source"]
_PASSES_PER_MERGE = 8

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_chunks)


def connected_components(links: DataFrame, chunk: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return the `component` of each `node`, given undirected edges between non-null `a` and `b`.

    The component ID is its node with the smallest hash, regardless of partitioning. If it is cheap to do so,
    co-locate neighbouring edges in the same partition to reduce the work left after the first iteration.

    Each chunk is contracted to star graphs. Nodes shared between chunks create bridge edges between their
    roots, forming a much smaller graph that is solved recursively. This reduces a high-degree node to one
    edge per chunk.
    """
    node_type = links.schema["a"].dataType.simpleString()
    contracted_df = links.select(
        "a", "b", F.xxhash64("a").alias("a_hash"), F.xxhash64("b").alias("b_hash")
    ).mapInArrow(
        partial(graph_chunks.in_chunks, graph_chunks.contract, chunk),
        f"node {node_type}, root {node_type}, opens_chunk boolean",
    )
    observation = Observation()
    star_edges = materialize(
        contracted_df.observe(
            observation, F.count_if("opens_chunk").alias("chunks")
        ).drop("opens_chunk")
    )
    if observation.get["chunks"] <= 1:
        return star_edges.withColumnRenamed("root", "component")

    roots = star_edges.groupBy("node").agg(
        F.min("root").alias("b"), F.max("root").alias("last_root")
    )
    shared_nodes = roots.filter(F.col("b") != F.col("last_root")).select("node", "b")
    root_pairs = splittable_join(star_edges, shared_nodes, ["node"]).select(
        F.col("root").alias("a"), "b"
    )
    bridge_edges, bridge_count = materialize_counted(
        root_pairs.filter(F.col("a") != F.col("b")).distinct()
    )
    if not bridge_count:
        return roots.select("node", F.col("b").alias("component"))

    # Co-locating each node's edges in one chunk eliminates a constant fraction of the nodes per iteration.
    symmetric_edges = bridge_edges.union(bridge_edges.select("b", "a"))
    partitioned_edges = symmetric_edges.repartition(
        ceil(2 * bridge_count / chunk), "a"
    ).sortWithinPartitions("a")
    root_components = connected_components(partitioned_edges, chunk).withColumnRenamed(
        "node", "b"
    )
    return splittable_join(roots, root_components, ["b"], "left").select(
        "node", F.coalesce("component", "b").alias("component")
    )


def _filter_improved_labels(
    labels: DataFrame, label_history: list[DataFrame]
) -> DataFrame:
    """Keep labels whose (`hops`, `source`) is strictly smaller than every previous label for the same node."""
    if not label_history:
        return labels
    previous_labels = union_all(label_history).select(
        F.col("node").alias("holder"), F.struct(*_LABEL_COLUMNS).alias("held")
    )
    return labels.join(
        previous_labels,
        (F.col("node") == F.col("holder"))
        & (F.col("held") <= F.struct(*_LABEL_COLUMNS)),
        "anti",
    )


def nearest_sources(
    links: DataFrame,
    offers: DataFrame,
    chunk: int = EDGES_PER_CHUNK,
    unlisted: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and distance in `hops`, breaking ties by smallest source.

    Args:
        links: Directed edges from `origin` to `node`, both bigint, with the `region` that contains `node`.
        offers: Initial candidate labels, with columns `region`, `node`, `hops` and `source`.
        unlisted: Callback for implicit edges that are too numerous to materialize. Takes updated labels and
            returns the candidate labels propagated along those edges.

    Each iteration solves whole regions, and only regions with an improved candidate label are revisited. The
    iteration count is therefore the number of region boundaries on the longest path, not the path length.
    Only updated labels are materialized and propagated.
    """
    relax_partition = partial(graph_chunks.in_chunks, graph_chunks.relax, chunk)
    label_history: list[DataFrame] = []
    while True:
        active_edges = splittable_join(
            links, offers.select("region").distinct(), ["region"], "semi"
        )
        partitioned_df = (
            union_all([active_edges, offers])
            .hint("rebalance", "region")
            .sortWithinPartitions("region")
        )
        relaxed_labels = min_row_per_key(
            partitioned_df.mapInArrow(
                relax_partition, "node long, hops int, source long"
            ),
            ["node"],
            _LABEL_COLUMNS,
        )
        updated_labels = materialize(
            _filter_improved_labels(relaxed_labels, label_history)
        )
        label_history.append(updated_labels)

        propagated_labels = splittable_join(
            links, updated_labels.withColumnRenamed("node", "origin"), ["origin"]
        )
        propagated_labels = propagated_labels.select(
            "region", "node", (F.col("hops") + 1).alias("hops"), "source"
        )
        if unlisted:
            propagated_labels = propagated_labels.unionByName(unlisted(updated_labels))
        offers, candidate_count = materialize_counted(
            _filter_improved_labels(propagated_labels, label_history)
        )
        best_labels = min_row_per_key(
            union_all(label_history), ["node"], _LABEL_COLUMNS
        )
        if not candidate_count:
            return best_labels
        if len(label_history) >= _PASSES_PER_MERGE:
            label_history = [materialize(best_labels)]
