"""Test the executor-side helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storesift.llm import arrays, task_sums
from storesift.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    WHITESPACE_WORD_PATTERN,
    tokenize_batch,
    tokenize,
)
from tests.llm.support import bare_words, make_documents, edge_case_rows, spaced_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbZ09 \n\t\x00.,-_É日😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenize_batch_matches_reference_and_hashes_consistently(texts):
    for pattern, reference_tokenizer in (
        (WHITESPACE_WORD_PATTERN, spaced_words),
        (ALPHANUMERIC_WORD_PATTERN, bare_words),
    ):
        words = tokenize_batch(
            pa.array(["sliced off", *texts], pa.string())[1:], pattern
        )
        spans = zip(words.starts, words.starts + words.lengths, strict=True)
        tokens = [words.data[start:end].tobytes().decode() for start, end in spans]

        assert tokens == [word for text in texts for word in reference_tokenizer(text)]
        assert words.counts.tolist() == [
            len(reference_tokenizer(text)) for text in texts
        ]
        hashes = words.hashes().tolist()
        assert (
            len(set(hashes))
            == len(set(tokens))
            == len(set(zip(tokens, hashes, strict=True)))
        )


def test_tokenize_column_expression_matches_reference(spark):
    token_columns = (
        tokenize("text", pattern)
        for pattern in (WHITESPACE_WORD_PATTERN, ALPHANUMERIC_WORD_PATTERN)
    )
    for text, whitespace_tokens, alphanumeric_tokens in (
        make_documents(spark, edge_case_rows()).select("text", *token_columns).collect()
    ):
        assert (whitespace_tokens or [], alphanumeric_tokens or []) == (
            spaced_words(text),
            bare_words(text),
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        b["key"].to_pylist()
        for b in arrays.rebatch_by_key(table.to_batches(batch_size), "key")
    ]

    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_sums_arrays_across_partitions_in_slices(spark):
    length = 100 * task_sums.NUM_SLICES + 10

    def count_by_bucket(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % length, None, length)
            for batch in batches
        )

    total = task_sums.sum_over_partitions(
        spark.range(0, 3 * length, 1, 5), count_by_bucket, length
    )

    assert total.tolist() == [3] * length
