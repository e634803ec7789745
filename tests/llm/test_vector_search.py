"""Test that the threshold algorithm matches exhaustive search and stops early when possible."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storesift.llm.queries import nearest_embeddings
from storesift.llm.vector_search import (
    ThresholdSearch,
    quantise_embeddings,
    search_top_k,
)
from tests.llm.support import to_multiset, run_reference_sql

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, vector string, scaled string"


def brute_force_top_k(vectors, query_id, k):
    query = vectors[query_id]
    scores = (
        (-sum(map(int.__mul__, query, v)), n)
        for n, v in vectors.items()
        if n != query_id
    )
    return [(vec_id, -negated_score) for negated_score, vec_id in sorted(scores)[:k]]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=4, max_size=60
    )
)
def test_single_query_with_ties_matches_brute_force(rows):
    search = ThresholdSearch(np.array(rows[:1]), np.array([0]), 3)
    search.run(np.array(rows), np.arange(len(rows)))

    actual = list(zip(search.ids[0], search.scores[0], strict=True))
    assert actual == brute_force_top_k(dict(enumerate(rows)), 0, 3)


def test_threshold_prunes_most_candidates_in_low_dimensions():
    vectors = (np.random.default_rng(1).normal(size=(20_000, 3)) * 1000).astype(int)
    search = ThresholdSearch(vectors[:20], np.full(20, -1), 5)

    search.run(vectors, np.arange(len(vectors)))

    assert (search.scores == -np.sort(-vectors[:20] @ vectors.T)[:, :5]).all()
    assert search.scored < 0.2 * 20 * len(vectors)


def test_blockwise_search_handles_ties_and_edge_cases(spark):
    rng = random.Random(1)
    valid_embeddings = {
        n: [rng.randrange(-8, 9) / 4 for _ in range(4)] for n in range(60)
    }
    valid_embeddings |= dict.fromkeys(range(60, 90), valid_embeddings[0])
    valid_embeddings |= {
        90: [],
        91: [1.5],
        92: [0.5] * 6,
        93: [2.0**20, 2.0**-10],
        94: [2.0**20, -(2.0**-20)],
    }
    invalid_embeddings = [None, [None, 1.0], [math.nan], [-math.inf], [1e30]]
    rows = [
        *valid_embeddings.items(),
        *enumerate(invalid_embeddings, 100),
        (None, [1.0]),
        (5, valid_embeddings[5]),
        (91, [1.0]),
    ]
    vectors_df = quantise_embeddings(
        spark.createDataFrame([(*row, "x", "y") for row in rows], EMBEDDING_SCHEMA)
    )
    vectors_df = vectors_df.checkpoint()

    result = search_top_k(
        vectors_df, vectors_df, 7, queries_per_block=40, candidates_per_block=5
    ).collect()

    quantised = {
        n: [math.floor(1024 * x) for x in vector]
        for n, vector in valid_embeddings.items()
    }
    assert sorted(map(tuple, result)) == [
        (query_id, rank, *neighbour)
        for query_id in quantised
        for rank, neighbour in enumerate(brute_force_top_k(quantised, query_id, 7), 1)
    ]
    small_df = vectors_df.filter("vec_id < 3")
    empty_df = vectors_df.limit(0)
    assert [
        search_top_k(*inputs).count()
        for inputs in ((small_df, small_df), (small_df, empty_df), (empty_df, small_df))
    ] == [6, 0, 0]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_reference_sql("nearest_embeddings", sample_dir("sf0.01"))
    result = nearest_embeddings(spark, sample_dir("sf0.01")).collect()
    assert to_multiset(result, *expected[0]) == to_multiset(expected, *expected[0])
