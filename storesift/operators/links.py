"""Link resolution and connected components for graphs of any depth.

One self-join per hop would take as many shuffles as there are links in the longest path.
Instead, each task applies path compression within its own partition. Only cross-partition
links are joined, using pointer jumping to double the distance covered on each pass.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.operators.groups import join_lookup
from storesift.sources.scratch import stage, stage_and_aggregate, workspace

BATCHES_PER_BLOCK = 50
EDGES_PER_TASK = 200_000
_UNLIMITED_HOPS = 2**60


def follow_links(
    nodes: DataFrame, max_hops: int = _UNLIMITED_HOPS, within: str | None = None
) -> DataFrame:
    """Resolve each node to the `end` value of its terminal node and the number of `hops` to it.

    `nodes` must have these columns:
      node   a unique id
      next   the id of another row, or null for a terminal node
      end    any value; only read where `next` is null
      place  a sort key that helps co-locate linked nodes. It only affects performance.

    Other columns pass through. `end` and `hops` are null for nodes whose path leads into a
    cycle or exceeds `max_hops`. The result reads from tables staged under `within`.
    """
    hops = F.col("next").isNotNull().cast("bigint")
    return _resolve_links(nodes.withColumn("hops", hops), max_hops, within).drop(
        "next", "place"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with the minimum id in its `component`.

    Each pass links every node to its smallest neighbour and contracts the resulting trees, so
    the number of passes is logarithmic. Adjacency lists are never materialised. Once the edges
    between trees are few enough to fit in one task, that task runs the remaining passes.
    """
    with workspace(edges.sparkSession) as work_dir:
        roots_by_pass = []
        edges, edge_count = stage_and_aggregate(edges, F.count("*"), work_dir)
        while edge_count > EDGES_PER_TASK:
            roots_by_pass.append(roots := _find_tree_roots(edges, work_dir))
            cross_tree_edges = _relabel(_relabel(edges, "a", roots), "b", roots).filter(
                "a != b"
            )
            edges, edge_count = stage_and_aggregate(
                cross_tree_edges.distinct(), F.count("*"), work_dir
            )
        schema = edges.select("a", "b").toDF("node", "component").schema.toNullable()
        labels = edges.coalesce(1).mapInArrow(_find_partition_components, schema)
        for roots in reversed(roots_by_pass):
            labels = _relabel(roots, "component", labels)
        return stage(labels)


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the minimum node connected via edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        crosses_trees = roots[src] != roots[dst]
        src = roots[src[crosses_trees]]
        dst = roots[dst[crosses_trees]]
    return roots


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        nodes = pa.concat_arrays([edges["a"], edges["b"]]).unique().sort()
        endpoints = (pc.index_in(edges[column], nodes).to_numpy() for column in "ab")
        components = nodes.take(compute_component_labels(*endpoints, len(nodes)))
        yield pa.record_batch({"node": nodes, "component": components})


def _resolve_links(nodes: DataFrame, max_hops: int, within: str | None) -> DataFrame:
    counts = F.array(F.count("next"), F.count("*"))
    compressed = _compress_paths_in_partitions(nodes, max_hops)
    nodes, (unresolved_count, total_count) = stage_and_aggregate(
        compressed, counts, within
    )
    if not unresolved_count:
        return nodes
    if unresolved_count == total_count:
        # No terminal nodes remain, so all of these nodes lead into cycles.
        null_columns = {
            name: F.when(F.lit(False), F.col(name)) for name in ("next", "end", "hops")
        }
        return nodes.withColumns(null_columns)
    target_ids = (
        nodes.filter("next IS NOT NULL").select(F.col("next").alias("node")).distinct()
    )
    targets = nodes.select("node", "next", "end", "hops", "place").join(
        target_ids, "node", "semi"
    )
    return _advance_pointers(
        nodes,
        _resolve_links(_advance_pointers(targets, targets, max_hops), max_hops, within),
        max_hops,
    )


def _advance_pointers(nodes: DataFrame, targets: DataFrame, max_hops: int) -> DataFrame:
    """Advance each unresolved node to its successor's `next` and `end`, accumulating `hops`."""
    successor = F.struct("next", "end", "hops").alias("ahead")
    joined = join_lookup(
        nodes, targets.select(F.col("node").alias("next"), successor), ["next"], "inner"
    )
    hops = F.col("hops") + F.col("ahead.hops")
    updates = {"next": F.col("ahead.next"), "end": F.col("ahead.end"), "hops": hops}
    advanced = joined.withColumns(
        {name: F.when(hops <= max_hops, value) for name, value in updates.items()}
    )
    return nodes.filter("next IS NULL").unionByName(advanced.drop("ahead"))


def _compress_paths_in_partitions(nodes: DataFrame, max_hops: int) -> DataFrame:
    batches_per_block = BATCHES_PER_BLOCK

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            yield from _compress_paths_in_block(
                pa.Table.from_batches(block), max_hops
            ).to_batches()

    partitioned = nodes.repartitionByRange("place", "node").sortWithinPartitions(
        "place"
    )
    return partitioned.mapInArrow(compress_partition, nodes.schema.toNullable())


def _compress_paths_in_block(block: pa.Table, max_hops: int) -> pa.Table:
    """Replace each row's link with that of the last row on its path within this block."""
    ids = block["node"].combine_chunks()
    next_index = pc.index_in(block["next"], value_set=ids).fill_null(-1).to_numpy()
    has_local_link = next_index >= 0
    initial_hops = block["hops"].fill_null(max_hops + 1).to_numpy()
    last_index = np.where(has_local_link, next_index, np.arange(len(block)))
    hops = np.where(has_local_link, initial_hops, 0)
    for _ in range(len(block).bit_length()):
        hops = np.minimum(hops + hops[last_index], max_hops + 1)
        last_index = last_index[last_index]
    hops += initial_hops[last_index]
    is_unresolvable = has_local_link[last_index] | (hops > max_hops)
    source_index = pa.array(last_index, mask=is_unresolvable)
    updates = {
        "next": block["next"].take(source_index),
        "end": block["end"].take(source_index),
        "hops": pa.array(hops, mask=is_unresolvable),
    }
    return pa.table(
        {name: updates.get(name, block[name]) for name in block.column_names}
    )


def _find_tree_roots(edges: DataFrame, work_dir: str) -> DataFrame:
    neighbours = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("least")
    )
    node = F.col("node")
    min_neighbour = F.col("least")
    forest = (
        neighbours.groupBy("node")
        .agg(F.min("least").alias("least"))
        .withColumns(
            {
                "next": F.when(min_neighbour < node, min_neighbour),
                "end": node,
                "place": node,
            }
        )
    )
    roots = follow_links(forest.drop("least"), within=work_dir)
    return roots.select("node", F.col("end").alias("component"))


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
