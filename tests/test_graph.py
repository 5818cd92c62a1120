"""Tests of the graph algorithms against brute-force references, using small chunks to force multiple passes."""

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duskwatt.operators.graph import connected_components, nearest_sources
from duskwatt.operators.graph_chunks import contract, in_chunks, relax
from duskwatt.sources.tables import create_local_dataframe

EDGE_LISTS = st.lists(
    st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1, max_size=40
)


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def group_nodes_by_label(labelled_nodes) -> set[frozenset]:
    groups = defaultdict(list)
    for node, label in labelled_nodes:
        groups[label].append(node)
    assert all(len(set(nodes)) == len(nodes) for nodes in groups.values())
    return set(map(frozenset, groups.values()))


def reference_labels(edges, initial_labels) -> dict:
    best_labels, queue = {}, list(initial_labels)
    while queue:
        node, hops, source = queue.pop(0)
        if node not in best_labels or (hops, source) < best_labels[node]:
            best_labels[node] = (hops, source)
            queue += [
                (target, hops + 1, source) for origin, target in edges if origin == node
            ]
    return best_labels


@settings(deadline=None, database=None)
@given(EDGE_LISTS)
def test_contract_reduces_chunk_to_connected_components(edges):
    a, b = zip(*edges, strict=True)
    hashes = {
        f"{name}_hash": [node * 17 % 31 for node in endpoints]
        for name, endpoints in (("a", a), ("b", b))
    }
    star_edges = contract(pa.table({"a": a, "b": b, **hashes})).to_pydict()
    assert group_nodes_by_label(
        zip(star_edges["node"], star_edges["root"], strict=True)
    ) == reference_components(edges)


@settings(deadline=None, database=None)
@given(
    EDGE_LISTS,
    st.lists(
        st.tuples(st.integers(-15, 15), st.integers(0, 3), st.integers(-3, 3)),
        max_size=5,
    ),
)
def test_relax_propagates_labels_to_all_reachable_nodes(edges, initial_labels):
    rows = [{"origin": origin, "node": node} for origin, node in edges]
    rows += [
        {"node": node, "hops": hops, "source": source}
        for node, hops, source in initial_labels
    ]
    schema = pa.schema(
        {
            "origin": pa.int64(),
            "node": pa.int64(),
            "hops": pa.int32(),
            "source": pa.int64(),
        }
    )
    result_rows = relax(pa.Table.from_pylist(rows, schema)).to_pylist()
    assert {
        row["node"]: (row["hops"], row["source"]) for row in result_rows
    } == reference_labels(edges, initial_labels)


def test_large_partition_is_processed_in_chunks():
    batches = pa.table({"n": range(25)}).to_batches(max_chunksize=4)
    sizes = in_chunks(lambda chunk: pa.table({"size": [len(chunk)]}), 10, batches)
    assert pa.Table.from_batches(sizes)["size"].to_pylist() == [12, 12, 1]


@pytest.mark.parametrize(("kind", "name"), [("long", int), ("string", "é{}".format)])
def test_connected_components_with_long_chain_high_degree_node_and_random_edges(
    spark, kind, name
):
    rng = Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [(name(a), name(b)) for a, b in rng.sample(edges, len(edges))]
    edges_df = create_local_dataframe(spark, edges, f"a {kind}, b {kind}")
    multi_pass_rows = connected_components(edges_df.repartition(6), chunk=150).collect()
    assert group_nodes_by_label(multi_pass_rows) == reference_components(edges)
    assert sorted(multi_pass_rows) == sorted(
        connected_components(edges_df.repartition(1)).collect()
    )


def test_nearest_sources_across_regions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges = [(n, n + 1) for n in range(60)] + [(5, 24), (100, 101)]
    edges += [(b, a) for a, b in edges]
    initial_labels = [(0, 1, 900), (60, 1, 800)]
    result_df = nearest_sources(
        create_local_dataframe(spark, edges, "origin long, node long").selectExpr(
            "node DIV 12 AS region", "*"
        ),
        create_local_dataframe(
            spark, initial_labels, "node long, hops int, source long"
        ).selectExpr("node DIV 12 AS region", "*"),
    )
    assert {
        node: (hops, source) for node, hops, source in result_df.collect()
    } == reference_labels(edges, initial_labels)
