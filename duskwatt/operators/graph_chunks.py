"""Task-local steps of the distributed algorithms in `graph`, applied to bounded chunks of edges."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def in_chunks(
    work: Callable[[pa.Table], pa.Table], limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `work` to chunks of about `limit` rows, keeping memory use independent of partition size."""
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += batch.num_rows
        if row_count >= limit:
            yield from work(pa.Table.from_batches(chunk)).to_batches()
            chunk, row_count = [], 0
    if row_count:
        yield from work(pa.Table.from_batches(chunk)).to_batches()


def contract(links: pa.Table) -> pa.Table:
    """Assign each node a `root`: the node with the smallest hash in its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), dtype=np.int64)
    hashes[node_indices] = np.concatenate(
        [links["a_hash"].to_numpy(), links["b_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    rank = np.empty_like(hash_order)
    rank[hash_order] = np.arange(len(nodes))

    a, b = np.split(rank[node_indices], 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]

    nodes = nodes.take(hash_order)
    return pa.table(
        {
            "node": nodes,
            "root": nodes.take(root),
            "opens_chunk": np.arange(len(nodes)) == 0,
        }
    )


def relax(rows: pa.Table) -> pa.Table:
    """Relax the chunk's edges until convergence and return the minimum label for each reachable node.

    Rows with non-null `hops` are candidate labels; the remaining rows are edges.
    """
    candidates = rows.filter(rows["hops"].is_valid())
    edges = rows.filter(rows["hops"].is_null()).sort_by("origin")
    node_ids = np.concatenate(
        [
            candidates["node"].to_numpy(),
            edges["origin"].to_numpy(),
            edges["node"].to_numpy(),
        ]
    )
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    seed_nodes, origin, target = np.split(
        node_indices, [len(candidates), len(candidates) + len(edges)]
    )
    edge_offsets = np.searchsorted(origin, np.arange(len(nodes) + 1))

    # Encode each label as a single integer that sorts by hops, then by source.
    sources, source_rank = np.unique(
        candidates["source"].to_numpy(), return_inverse=True
    )
    hop_stride = max(len(sources), 1)
    unreached_label = np.iinfo(np.int64).max
    labels = np.full(len(nodes), unreached_label)
    np.minimum.at(
        labels,
        seed_nodes,
        candidates["hops"].to_numpy().astype(np.int64) * hop_stride + source_rank,
    )

    frontier = np.unique(seed_nodes)
    while len(frontier):
        out_degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
        out_edges = np.repeat(
            edge_offsets[frontier + 1] - np.cumsum(out_degrees), out_degrees
        ) + np.arange(out_degrees.sum())
        improving_edges = out_edges[
            labels[origin[out_edges]] + hop_stride < labels[target[out_edges]]
        ]
        np.minimum.at(
            labels,
            target[improving_edges],
            labels[origin[improving_edges]] + hop_stride,
        )
        frontier = np.unique(target[improving_edges])

    is_reached = labels != unreached_label
    hops, source_rank = np.divmod(labels[is_reached], hop_stride)
    return pa.table(
        {
            "node": nodes[is_reached],
            "hops": hops.astype(np.int32),
            "source": sources[source_rank],
        }
    )
