"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of blocks
forms one group of a cogroup. Within a group, candidates are sorted once per dimension. Each query
scans those lists in the direction given by the sign of its components, scores every candidate it
encounters, and stops once the upper bound at the current depth shows that no unseen candidate can
enter its top k.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.llm.arrays import parent_indices, concat_ranges
from storesift.operators.groups import top_per_key
from storesift.operators.rows import get_task_count, with_columns_no_pushdown

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096

_CANDIDATES_PER_PRODUCT = 256
_NO_SCORE = -np.iinfo(np.int64).max


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each `embedding` to an integer `vector` using floor(scale * x), keyed by `vec_id`.

    Drops rows with a null id, a null embedding, null or non-finite components, or a norm large
    enough for an inner product to overflow 64 bits. Duplicate ids keep the lexicographically
    greatest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = with_columns_no_pushdown(
        embeddings.select("vec_id", "embedding"), scaled=scaled
    )
    # A null component makes this null, and NaN compares greater than any number.
    squared_norm_bound = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return (
        scaled_df.filter(F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(F.transform("scaled", lambda x: F.floor(x))).alias("vector"))
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise_embeddings`, and are read twice. A query
    never matches its own id. Ties go to the smaller id. Shorter vectors are zero-padded, so an
    empty vector scores 0. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidates_per_block))
    query_df = queries.withColumn("query_block", _hash_block_id(n_query_blocks))
    query_df = query_df.withColumn(
        "candidate_block", _explode_block_ids(n_candidate_blocks)
    )
    candidate_df = candidates.withColumn(
        "candidate_block", _hash_block_id(n_candidate_blocks)
    )
    candidate_df = candidate_df.withColumn(
        "query_block", _explode_block_ids(n_query_blocks)
    )

    tile_keys = ["query_block", "candidate_block"]
    query_df, candidate_df = (
        df.repartition(get_task_count(df), *tile_keys)
        for df in (query_df, candidate_df)
    )
    tile_matches = (
        query_df.withColumnsRenamed({"vec_id": "query_id", "vector": "query"})
        .groupBy(*tile_keys)
        .cogroup(candidate_df.groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    top_k = top_per_key(tile_matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class ThresholdSearch:
    """The threshold algorithm for a batch of queries over one block of candidates.

    After `run`, row i of `scores` and `ids` holds the results for query i, best first, and
    `scored` is the number of inner products computed.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self._queries = queries
        self._query_ids = query_ids
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0

    def run(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Scan the sorted lists to increasing depths until every query's top k is final."""
        ascending = np.argsort(vectors, axis=0)
        descending = ascending[::-1]
        dimensions = np.arange(vectors.shape[1])
        unseen = np.ones(len(vectors), bool)
        active, depth = np.arange(len(self._queries)), 0
        while len(active) and unseen.any():
            next_depth = min(len(vectors), depth + 1 + depth // 2)
            is_negative = self._queries[active] < 0
            candidates = np.union1d(
                ascending[depth:next_depth, is_negative.any(axis=0)],
                descending[depth:next_depth, ~is_negative.all(axis=0)],
            )
            new_candidates = candidates[unseen[candidates]]
            unseen[new_candidates] = False
            for start in range(0, len(new_candidates), _CANDIDATES_PER_PRODUCT):
                batch_idx = new_candidates[start : start + _CANDIDATES_PER_PRODUCT]
                self._score(active, vectors[batch_idx], ids[batch_idx])
            low, high = (
                vectors[order[next_depth - 1], dimensions]
                for order in (ascending, descending)
            )
            # Unlike a score, the bound mixes components of many candidates and could overflow int64.
            upper_bound = (
                self._queries[active] * np.where(is_negative, low, high)
            ).sum(1, dtype=object)
            # An unseen candidate that equals the kth score could still win the tie-break on id.
            active = active[upper_bound >= self.scores[active, -1]]
            depth = next_depth

    def _score(self, active: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        products = _inner_products(self._queries[active], vectors)
        self.scored += products.size
        is_eligible = (products >= self.scores[active, -1:]) & (
            ids != self._query_ids[active, None]
        )
        row_idx, col_idx = np.nonzero(is_eligible)
        changed = np.unique(active[row_idx])
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(changed, k), active[row_idx]])
        scores = np.concatenate(
            [self.scores[changed].ravel(), products[row_idx, col_idx]]
        )
        candidate_ids = np.concatenate([self.ids[changed].ravel(), ids[col_idx]])
        order = np.lexsort((candidate_ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = (
            scores[top_k_idx],
            candidate_ids[top_k_idx],
        )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using the much faster float64 path when it is exact."""
    upper_bound = (
        int(np.abs(queries).max()) * int(np.abs(vectors).max()) * vectors.shape[1]
    )
    exact_type = np.float64 if upper_bound < 2**53 else np.int64
    return (queries.astype(exact_type) @ vectors.astype(exact_type).T).astype(np.int64)


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    vector_cols = [
        query_table["query"].combine_chunks(),
        candidate_table["vector"].combine_chunks(),
    ]
    n_dims = max(
        column.value_lengths().to_numpy().max(initial=1) for column in vector_cols
    )
    queries, vectors = (_matrix(column, n_dims) for column in vector_cols)
    query_ids = query_table["query_id"].to_numpy()
    search = ThresholdSearch(queries, query_ids, k)
    search.run(vectors, candidate_table["vec_id"].to_numpy())
    has_score = search.scores != _NO_SCORE
    return pa.table(
        {
            "query_id": np.repeat(query_ids, has_score.sum(axis=1)),
            "vec_id": search.ids[has_score],
            "score": search.scores[has_score],
        }
    )


def _matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
