"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Texts with identical shingle sets are deduplicated. The LSH forest connects the rest into
neighbourhoods, the connected components of the candidate pairs. A dense neighbourhood is compared
as one group, and a sparse one is split by LSH leaf (`stem`). Within a group, exact similarities are
computed by matrix multiplication. Large groups are split into blocks of bounded size, and each pair
of blocks forms a tile. Each task counts its links locally and emits only a spanning forest, so a
large cluster of near-duplicates is never materialised as pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.llm import arrays
from storesift.llm.arrays import is_run_start, parent_indices, concat_ranges, runs
from storesift.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
)
from storesift.llm.lsh_forest import CHUNK_BYTES, LSHForest, hash_shingles
from storesift.operators.groups import first_per_key, join_lookup, semi_join
from storesift.operators.links import connected_components, compute_component_labels
from storesift.operators.rows import get_task_count
from storesift.sources.scratch import (
    broadcast_if_small,
    stage,
    stage_and_aggregate,
    workspace,
)

TEXTS_PER_BLOCK = 768
SHINGLES_PER_BLOCK = 1 << 19

_COLUMNS_PER_PRODUCT = 1024
_MEMBER_COLUMNS = [
    *DOCUMENT_KEY,
    "fingerprint",
    "copies",
    "size",
    "group",
    "blocks",
    "earlier",
    "is_part",
]
_LINKS_SCHEMA = "fingerprint binary, n_links bigint, root binary, is_part boolean"


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LSHForest | None = None,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates, adding `n_links`, `class_id`, `class_size` and `is_first`.

    Two rows are linked if their shingle similarity reaches the forest's threshold: by default 0.8,
    on shingles of five whitespace-delimited words with ASCII letters lowercased. Every link is
    verified, and each is found with the forest's recall. A cluster is a connected component of
    linked rows. Its `class_id` is its minimum `doc_id`, and that document is flagged `is_first`.

    A text of fewer than five words is one shingle. Rows with no words or a null id are never
    linked. Duplicate rows are linked to each other and share the same `is_first` value. Texts are
    never truncated. Empty input produces empty output. Existing columns with the output names are
    overwritten. `texts_per_block` bounds memory use; the recall guarantee holds for any value.
    """
    rows = _with_clusters(
        docs, _find_linked_documents(docs, forest or LSHForest(), texts_per_block)
    )
    output_cols = ("class_id", "class_size", "n_links", "is_first")
    return unpack_rows(rows, **{name: F.col(name) for name in output_cols})


def keep_first_per_cluster(
    docs: DataFrame, forest: LSHForest | None = None
) -> DataFrame:
    """Keep one unchanged copy of each cluster's first document (see `cluster_near_duplicates`)."""
    linked = _find_linked_documents(docs, forest or LSHForest(), TEXTS_PER_BLOCK)
    first_docs = _with_clusters(docs, linked).filter("is_first")
    deduplicated = first_docs.filter("n_rows = 1").select("row")
    if not linked.filter("n_rows > 1").isEmpty():
        duplicates = first_docs.filter("n_rows > 1").withColumn(
            "spelt", F.col("row").cast("string")
        )
        deduplicated = deduplicated.union(
            first_per_key(duplicates, ["first"], ["spelt"]).select("row")
        )
    return unpack_rows(deduplicated)


def assign_comparison_groups(
    shingle_sets: DataFrame,
    neighbourhoods: DataFrame,
    texts_per_block: int,
    work_dir: str,
) -> DataFrame:
    """Return one row per shingle set and comparison `group`, with the group's number of `blocks`.

    Shared passages and incremental edits can chain many dissimilar texts into one neighbourhood,
    which has a quadratic comparison cost. It is split into one group per LSH leaf when that shuffles
    fewer shingles. A pair is then counted only in the first tree where it shares a leaf, so each row
    carries its stems from the preceding trees in `earlier`.
    """
    fractional_blocks = F.greatest(
        F.count("*") / texts_per_block, F.sum("size") / SHINGLES_PER_BLOCK
    )
    blocks = F.least(F.ceil(fractional_blocks), F.count("*"))
    cost_aggs = [blocks.alias("blocks"), (blocks * F.sum("size")).alias("sent")]

    members = shingle_sets.join(
        neighbourhoods.toDF("fingerprint", "neighbourhood"), "fingerprint"
    )
    unsplit_costs = members.groupBy("neighbourhood").agg(*cost_aggs)
    unsplit_costs, max_blocks = stage_and_aggregate(
        unsplit_costs, F.zeroifnull(F.max("blocks")), work_dir
    )
    if max_blocks <= 1:
        return _group_by_neighbourhood(members, unsplit_costs).select(*_MEMBER_COLUMNS)

    leaf_costs = _group_by_leaf(members, unsplit_costs.filter("blocks > 1")).groupBy(
        "neighbourhood", "group"
    )
    leaf_costs = stage(
        leaf_costs.agg(*cost_aggs, F.count("*").alias("texts")).filter("texts > 1"),
        work_dir,
    )
    split_costs = leaf_costs.groupBy("neighbourhood").agg(
        F.sum("sent").alias("sent_by_stem")
    )
    sparse = unsplit_costs.join(split_costs, "neighbourhood").filter(
        "sent_by_stem < sent"
    )
    sparse, n_sparse = stage_and_aggregate(sparse, F.count("*"), work_dir)
    dense = _group_by_neighbourhood(
        members, unsplit_costs.join(sparse, "neighbourhood", "anti")
    ).select(*_MEMBER_COLUMNS)
    if not n_sparse:
        return dense
    leaf_members = _group_by_leaf(members, sparse).join(
        leaf_costs.select("group", "blocks"), "group"
    )
    return dense.union(leaf_members.select(*_MEMBER_COLUMNS))


def _find_linked_documents(
    docs: DataFrame, forest: LSHForest, texts_per_block: int
) -> DataFrame:
    """Return each linked document's key, `n_rows`, `n_links`, `class_size` and cluster `first`."""
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as work_dir:
        sketches = stage(forest.sketch(texts), work_dir)
        shingle_sets = first_per_key(
            sketches, ["fingerprint"], DOCUMENT_KEY, copies=F.count("*")
        )
        shingle_sets = stage(shingle_sets, work_dir)
        neighbourhoods = connected_components(
            forest.candidate_chains(shingle_sets, work_dir)
        )
        members = assign_comparison_groups(
            shingle_sets, neighbourhoods, texts_per_block, work_dir
        )
        links = stage(_verify(texts, members, forest), work_dir)
        clusters = _build_clusters(shingle_sets, links, work_dir)
        key_counts = sketches.groupBy(*DOCUMENT_KEY, "fingerprint").agg(
            F.count("*").alias("n_rows")
        )
        return stage(key_counts.join(clusters, "fingerprint").drop("fingerprint"))


def _with_clusters(docs: DataFrame, linked: DataFrame) -> DataFrame:
    first_key = F.coalesce("first", F.struct(*DOCUMENT_KEY))
    return (
        pack_rows(docs)
        .join(linked, DOCUMENT_KEY, "left")
        .fillna({"n_rows": 1, "n_links": 0, "class_size": 1})
        .withColumns(
            {
                "class_id": first_key["doc_id"],
                "is_first": first_key == F.struct(*DOCUMENT_KEY),
            }
        )
    )


def _group_by_neighbourhood(members: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    return members.join(neighbourhoods, "neighbourhood").withColumns(
        {
            "group": F.xxhash64("neighbourhood"),
            "earlier": F.array().cast("array<bigint>"),
            "is_part": F.col("blocks") > 1,
        }
    )


def _group_by_leaf(members: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    matched_members = semi_join(members, neighbourhoods, ["neighbourhood"])
    return matched_members.select(
        "*", F.posexplode("stems").alias("tree", "stem")
    ).withColumns(
        {
            "group": F.xxhash64("neighbourhood", "tree", "stem"),
            "earlier": F.slice("stems", 1, "tree"),
            "is_part": F.lit(True),
        }
    )


def _verify(texts: DataFrame, members: DataFrame, forest: LSHForest) -> DataFrame:
    """Verify candidates, returning each linked set's `n_links` and component `root` per tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "tile"):
            tile_starts, tile_sizes = runs(batch["tile"].to_numpy())
            shingle_counts = np.add.reduceat(batch["size"].to_numpy(), tile_starts)
            for chunk in arrays.slice_by_size(shingle_counts, CHUNK_BYTES):
                yield _find_links_in_tiles(
                    batch.slice(tile_starts[chunk.start], tile_sizes[chunk].sum()),
                    forest,
                )

    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_block = F.col("other")
    return (
        texts.join(broadcast_if_small(members), DOCUMENT_KEY)
        .dropDuplicates(["fingerprint", "group"])
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
        )
        .select(
            F.xxhash64(
                "group", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("int").alias("side"),
            *("is_part", "earlier", "fingerprint", "copies", "size", "text"),
        )
        .repartition(get_task_count(texts), "tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(verify_partition, _LINKS_SCHEMA)
    )


def _build_clusters(
    shingle_sets: DataFrame, links: DataFrame, work_dir: str
) -> DataFrame:
    """Return `n_links`, `class_size` and `first` for each fingerprint with a link or duplicate."""
    linked = links.groupBy("fingerprint").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    )
    cross_tile_edges = (
        links.filter("is_part").select("fingerprint", "root").toDF("a", "b")
    )
    if not cross_tile_edges.isEmpty():
        components = connected_components(cross_tile_edges).toDF(
            "fingerprint", "joined"
        )
        linked = linked.join(components, "fingerprint", "left")
        linked = linked.withColumn("root", F.coalesce("joined", "root"))
    members = (
        shingle_sets.join(linked, "fingerprint", "left")
        .select(
            "fingerprint",
            "copies",
            F.struct(*DOCUMENT_KEY).alias("key"),
            F.coalesce("root", "fingerprint").alias("root"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    members = stage(members, work_dir)
    clusters = members.groupBy("root").agg(
        F.sum("copies").alias("class_size"), F.min("key").alias("first")
    )
    return join_lookup(members, clusters, ["root"], "inner").drop(
        "root", "copies", "key"
    )


def _find_links_in_tiles(batch: pa.RecordBatch, forest: LSHForest) -> pa.RecordBatch:
    hashes, counts = hash_shingles(batch["text"], forest.shingle_words)
    offsets = arrays.lengths_to_offsets(counts)
    tile_ids, side, copies = arrays.numbers(batch, "tile", "side", "copies")
    numerator, denominator = (
        Fraction(forest.threshold).limit_denominator(1000).as_integer_ratio()
    )
    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for start, n_rows in zip(*runs(tile_ids), strict=True):
        tile = slice(start, start + n_rows)
        left = np.flatnonzero(side[tile] <= 0)
        right = np.flatnonzero(side[tile] >= 0)
        shingle_range = slice(offsets[start], offsets[start + n_rows])
        sizes, overlaps = _count_shared_shingles(
            hashes[shingle_range], counts[tile], left, right
        )
        x, y = np.nonzero(
            overlaps * (numerator + denominator)
            >= numerator * (sizes[left, None] + sizes[right])
        )
        x, y = left[x], right[y]
        if not side[start]:
            x, y = x[x < y], y[x < y]
        for stems in batch["earlier"][tile].flatten().to_numpy().reshape(n_rows, -1).T:
            different_leaf = stems[x] != stems[y]
            x, y = x[different_leaf], y[different_leaf]
        n_links[tile] = np.bincount(x, copies[tile][y], n_rows) + np.bincount(
            y, copies[tile][x], n_rows
        )
        roots[tile] = start + compute_component_labels(x, y, n_rows)
    fingerprints = batch["fingerprint"]
    columns = [fingerprints, n_links, fingerprints.take(roots), batch["is_part"]]
    links = pa.record_batch(columns, ["fingerprint", "n_links", "root", "is_part"])
    return links.filter(n_links > 0)


def _count_shared_shingles(
    hashes: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the left-by-right matrix of intersection sizes.

    Shingles that occur in the same texts, as in a shared passage, collapse into one weighted column.
    """
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = parent_indices(counts)[order]
    distinct = is_run_start(hashes, text_ids)
    text_ids = text_ids[distinct]
    starts, doc_freqs = runs(hashes[distinct])
    posting_hashes = np.add.reduceat(arrays.mix64(text_ids.view(np.uint64) + 1), starts)
    shared = np.flatnonzero(doc_freqs > 1)
    _, unique_indices, weights = np.unique(
        posting_hashes[shared], return_index=True, return_counts=True
    )

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(unique_indices), _COLUMNS_PER_PRODUCT):
        chunk = slice(start, start + _COLUMNS_PER_PRODUCT)
        columns = shared[unique_indices[chunk]]
        incidence = np.zeros((len(counts), len(columns)), bool)
        incidence[
            text_ids[concat_ranges(starts[columns], doc_freqs[columns])],
            parent_indices(doc_freqs[columns]),
        ] = True
        overlaps += (incidence[left] * weights[chunk].astype(float)) @ incidence[
            right
        ].astype(float).T
    return np.bincount(text_ids, minlength=len(counts)), overlaps
