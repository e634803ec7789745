"""Test suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storesift.llm.queries import substring_dedup_report
from storesift.llm.substring_dedup import remove_repeated_substrings
from storesift.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.support import (
    to_multiset,
    make_documents,
    mutate_text,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    read_sample_rows,
)

RESULT_COLUMNS = ("doc_id", "n_bytes", "kept_bytes", "removed_spans")
BYTE_STRATEGY = st.sampled_from([0, 1, 255])


def brute_force_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row for row in rows if row[0] is not None}, key=lambda r: r[0]
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results[doc_id, text] = kept_bytes, tuple(
            match.span() for match in re.finditer(b"\1+", removal_mask)
        )
    encoded_rows = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    return Counter(
        (i, len(data), *results.get((i, text), (data, ())))
        for i, text, data in encoded_rows
    )


@settings(deadline=None)
@given(st.lists(BYTE_STRATEGY, max_size=40), st.integers(1, 6), st.integers(1, 50))
def test_suffix_and_lcp_arrays_match_brute_force(chunk, repeats, limit):
    text = bytes(chunk * repeats + chunk[::-1])
    data = np.frombuffer(text, np.uint8)

    suffix_array = build_suffix_array(data)

    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == [
        min(n, limit) for n in prefix_lengths
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sets(st.tuples(BYTE_STRATEGY, BYTE_STRATEGY), min_size=1), min_size=1
        )
    )
)
def test_merge_runs_finds_duplicates_from_earlier_runs(groups):
    rows = [
        (n, s) for n, group in enumerate(groups) for run in group for s in sorted(run)
    ]
    strings = np.array([string for _, string in rows], np.uint8).reshape(-1, 2)
    run_lengths = np.array([len(run) for group in groups for run in group], int)

    passes = merge_runs(
        strings, run_lengths, np.array([len(group) for group in groups], int)
    )

    duplicate_pairs = sorted(
        pair for later, earlier in passes for pair in zip(later, earlier, strict=True)
    )
    assert [later for later, _ in duplicate_pairs] == [
        n for n, row in enumerate(rows) if row in rows[:n]
    ]
    assert all(
        earlier < later and rows[earlier] == rows[later]
        for later, earlier in duplicate_pairs
    )


def test_handles_duplicate_documents_shared_passages_and_edge_cases(spark):
    original = random_text("original", 300)
    passage = random_text("passage", 60)
    rows = [
        *edge_case_rows(),
        (5, original),
        (3, original),
        (4, mutate_text(original, 1, 6)),
        *(
            (20 + n, f"{random_text(n, 20)} {passage} {random_text(n + 99, 20)}")
            for n in range(30)
        ),
        (60, "<" + passage[:99] + ">"),
        (61, "[" + passage[:100] + "]"),
        (62, "è" + "q" * 99 + "é"),
        (63, "Ĩ" + "q" * 99 + "!"),
        (64, "a" * 100),
        (65, "b" * 101),
        (9020, "then " + random_text("repeated", 60)),
    ]

    docs_df = make_documents(spark, rows).selectExpr("*", "'replaced' AS N_Bytes")
    result = remove_repeated_substrings(
        docs_df, shard_bytes=2000, runs_per_merge=4
    ).collect()

    assert to_multiset(result, *RESULT_COLUMNS) == brute_force_dedup(rows, 100)
    assert preserves_extra_columns(result)
    by_id = {row["doc_id"]: row for row in result}
    assert [by_id[n]["n_removed"] for n in (3, 60, 61, 64, 65)] == [0, 0, 100, 0, 100]
    assert by_id[5]["text"] == "" and by_id[63]["text"] == "�!"


@pytest.mark.parametrize("length", [7, 300])
def test_deduplicates_repetitive_text_across_shards(spark, many_tasks, length):
    rng = random.Random(length)
    chunks = ["".join(rng.choices("ab\0", k=length // 3)) for _ in range(5)]
    rows = [(n, "".join(rng.choices(chunks, k=rng.randrange(25)))) for n in range(80)]

    docs_df = make_documents(spark, rows + rows[:9])
    result = remove_repeated_substrings(
        docs_df, length, 20 * length, runs_per_merge=9
    ).collect()

    assert to_multiset(result, *RESULT_COLUMNS) == brute_force_dedup(
        rows + rows[:9], length
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, spans in brute_force_dedup(
            read_sample_rows(data_dir), 100
        )
    )
    assert (
        Counter(map(tuple, substring_dedup_report(spark, data_dir).collect()))
        == expected
    )
