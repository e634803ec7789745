"""Exact substring deduplication across a corpus, using suffix arrays.

A window is a substring of `min_length` bytes. The job has four steps:

1. Exclude exact duplicate documents, and segments whose anchors occur only once, from the search.
2. Split the rest into shards. Each shard's suffix array and longest common prefix (LCP) array
   group its identical windows, and all but the first occurrence are marked as duplicates.
3. Emit the first occurrences in suffix order, as short sorted runs that include their bytes.
   Shuffle the runs by anchor and merge them by binary search to find cross-shard duplicates.
4. Remove the duplicate spans from the texts.

Windows are compared byte for byte. The work is linear, since no shard is searched for another
shard's text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.llm import arrays
from storesift.llm.anchors import (
    CHUNK_BYTES,
    Segments,
    find_repeated_anchors,
    compute_segments,
)
from storesift.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    to_byte_buffer,
)
from storesift.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
)
from storesift.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from storesift.operators.groups import join_lookup
from storesift.operators.rows import get_task_count
from storesift.sources.scratch import stage, workspace

SHARD_BYTES = 1 << 18
RUNS_PER_MERGE = 4096

_WINDOWS_PER_SEARCH = 1 << 14
# `steps` holds the byte offsets of a run's windows in `text`, and `meeting` is its merge group key.
# A row with null `steps` is a confirmed duplicate span.
_RUN_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint,"
    " meeting bigint, text binary, steps binary"
)
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    runs_per_merge: int = RUNS_PER_MERGE,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings are matched against the
    original input, may overlap, and never span documents. Each row is returned with:
      kept_bytes          the exact UTF-8 bytes that remain
      text                the same bytes as a string, with U+FFFD where a character was split
      removed_spans       the maximal removed spans, as `start` and `end` byte offsets
      n_bytes, n_removed  the number of input bytes and of removed bytes

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are
    excluded from matching and keep their text. Duplicate rows count as one document and get the
    same result; different texts with the same id are ordered by hash. Empty input returns no rows.
    Existing columns with the same names as the added ones are overwritten. `shard_bytes` and
    `runs_per_merge` limit memory use and do not affect the result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = select_keyed_texts(docs).filter(
        f"doc_id IS NOT NULL AND octet_length(text) >= {min_length}"
    )
    with workspace(docs.sparkSession) as work_dir:
        doc_index = stage(_with_first_doc_id(texts, work_dir), work_dir)
        anchors = _collect_candidate_anchors(
            stage(find_repeated_anchors(texts, min_length), work_dir), runs_per_merge
        )
        canonical_docs = doc_index.filter("doc_id = first_id").join(
            anchors, "text_hash"
        )
        candidates = texts.join(
            canonical_docs.select(*DOCUMENT_KEY, "anchors"), DOCUMENT_KEY
        )
        # Sort for determinism: a retried task must build the same shards and emit the same rows.
        duplicate_spans = (
            candidates.sortWithinPartitions(*DOCUMENT_KEY)
            .mapInArrow(
                partial(_build_sorted_runs, window=min_length, shard_bytes=shard_bytes),
                _RUN_SCHEMA,
            )
            .repartition(get_task_count(docs), "meeting")
            .sortWithinPartitions("meeting", *DOCUMENT_KEY, "start")
            .mapInArrow(partial(_merge_run_groups, window=min_length), _SPAN_SCHEMA)
        )
        full_doc_spans = doc_index.filter("doc_id > first_id").select(
            *DOCUMENT_KEY, F.lit(0), "n_bytes"
        )
        spans_agg = F.collect_list(F.struct("start", "end")).alias("spans")
        spans = stage(
            duplicate_spans.union(full_doc_spans).groupBy(*DOCUMENT_KEY).agg(spans_agg)
        )

    remove_spans_udf = F.arrow_udf(
        _remove_spans_in_batches,
        "kept binary, spans array<struct<start: bigint, end: bigint>>",
    )
    text = F.coalesce("row.text", F.lit(""))
    n_bytes = F.octet_length(text).cast("bigint")
    return unpack_rows(
        pack_rows(docs)
        .join(spans, DOCUMENT_KEY, "left")
        .withColumn("cut", remove_spans_udf(text, "spans")),
        text=F.make_valid_utf8(F.col("cut.kept").cast("string")),
        kept_bytes=F.col("cut.kept"),
        removed_spans=F.col("cut.spans"),
        n_bytes=n_bytes,
        n_removed=n_bytes - F.octet_length("cut.kept"),
    )


def _with_first_doc_id(texts: DataFrame, work_dir: str) -> DataFrame:
    """Return each document's key, `n_bytes` and `first_id` (the lowest id with the same text)."""
    digest_cols = {
        "digest": F.unhex(F.sha2("text", 256)),
        "n_bytes": F.octet_length("text"),
    }
    digests = stage(texts.withColumns(digest_cols).drop("text").distinct(), work_dir)
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return join_lookup(digests, first_ids, ["digest"], "inner").drop("digest")


def _collect_candidate_anchors(
    repeated_anchors: DataFrame, runs_per_merge: int
) -> DataFrame:
    """Collect each text's repeated `anchors`, each with its number of merge groups (`meetings`)."""
    group_count = F.ceil(F.sum("times") / runs_per_merge).alias("meetings")
    skewed_anchors = (
        repeated_anchors.groupBy("anchor").agg(group_count).filter("meetings > 1")
    )
    return (
        join_lookup(repeated_anchors, skewed_anchors, ["anchor"])
        .fillna({"meetings": 1})
        .groupBy("text_hash")
        .agg(F.collect_set(F.struct("anchor", "meetings")).alias("anchors"))
    )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.iter_text_chunks(batches, "text", CHUNK_BYTES):
        data, offsets = to_byte_buffer(docs["text"])
        anchors, group_counts = (
            field.to_numpy() for field in docs["anchors"].flatten().flatten()
        )
        anchors, first_indices = np.unique(anchors, return_index=True)
        segments = compute_segments(data, offsets, window)
        anchor_idx = np.minimum(anchors.searchsorted(segments.anchor), len(anchors) - 1)
        is_candidate = anchors[anchor_idx] == segments.anchor
        segments = segments.take(is_candidate)
        group_counts = group_counts[first_indices[anchor_idx[is_candidate]]]
        for shard_slice in arrays.slice_by_size(
            _non_overlapping_bytes(segments, window), shard_bytes
        ):
            shard = _Shard(docs, data, offsets, segments.take(shard_slice), window)
            duplicates, first_occurrences = shard.split_windows()
            yield shard.settled_spans(duplicates)
            yield shard.sorted_runs(first_occurrences, group_counts[shard_slice])


def _non_overlapping_bytes(segments: Segments, window: int) -> np.ndarray:
    """Return how many bytes each segment adds to a shard, counting adjacent overlaps once."""
    is_adjacent_to_next = np.diff(segments.start, append=-1) == segments.count
    return segments.count + np.where(is_adjacent_to_next, 0, window - 1)


class _Shard:
    """A buffer of concatenated segments, in which windows are identified by byte offset."""

    def __init__(
        self,
        docs: pa.RecordBatch,
        data: np.ndarray,
        offsets: np.ndarray,
        segments: Segments,
        window: int,
    ):
        self._keys = docs.select(DOCUMENT_KEY)
        self._segments = segments
        self._window = window
        sizes = _non_overlapping_bytes(segments, window)
        self._text = data[concat_ranges(segments.start, sizes)]
        self._in_shard = lengths_to_offsets(sizes)[:-1]
        self._in_document = segments.start - offsets[segments.row]
        self._segment_at = np.full(len(self._text), -1, np.int32)
        self._segment_at[concat_ranges(self._in_shard, segments.count)] = (
            parent_indices(segments.count)
        )

    def split_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Split the shard's windows into duplicates and first occurrences, in suffix order."""
        suffix_array = build_suffix_array(self._text)
        prefix_ids = np.cumsum(
            build_lcp_array(self._text, suffix_array, self._window) < self._window
        )
        segment = self._segment_at[suffix_array]
        valid_idx = np.flatnonzero(segment >= 0)
        windows = suffix_array[valid_idx]
        keys = np.rec.fromarrays(
            arrays.numbers(self._keys.take(self._segments.row), *DOCUMENT_KEY)
        )
        run_starts, run_lengths = runs(self._segments.row)
        doc_ranks = np.repeat(
            np.unique(keys[run_starts], return_inverse=True)[1], run_lengths
        )
        positions = (
            windows
            + ((doc_ranks << 32) + self._in_document - self._in_shard)[
                segment[valid_idx]
            ]
        )
        run_starts, run_lengths = runs(prefix_ids[valid_idx])
        is_duplicate = positions > np.repeat(
            np.minimum.reduceat(positions, run_starts), run_lengths
        )
        return windows[is_duplicate], windows[~is_duplicate]

    def settled_spans(self, duplicates: np.ndarray) -> pa.RecordBatch:
        """Build span rows for confirmed duplicate windows. These can go to any merge group."""
        duplicates = np.sort(duplicates)
        segment = self._segment_at[duplicates]
        start = duplicates + (self._in_document - self._in_shard)[segment]
        spans = _windows_to_spans(
            self._keys, self._segments.row[segment], start, self._window
        )
        nulls = pa.nulls(len(spans["start"]), pa.binary())
        shuffle_keys = spans["text_hash"] + spans["start"]
        return pa.record_batch(
            spans | {"meeting": shuffle_keys, "text": nulls, "steps": nulls}
        )

    def sorted_runs(
        self, windows: np.ndarray, group_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one row per segment and merge group, preserving the order of the windows."""
        segment = self._segment_at[windows]
        # Salt skewed anchors with a hash of the full window to spread them across merge groups.
        skewed_idx = np.flatnonzero(group_counts[segment] > 1)
        hash_multipliers = arrays.mix64(np.arange(1, self._window + 1, dtype=np.uint64))
        window_bytes = sliding_window_view(self._text, self._window)[
            windows[skewed_idx]
        ]
        salt = np.zeros(len(windows), np.int64)
        hashes = arrays.mix64(
            np.einsum("ij,j->i", window_bytes, hash_multipliers)
        ).view(np.int64)
        salt[skewed_idx] = hashes % group_counts[segment[skewed_idx]]

        run_ids = lengths_to_offsets(group_counts)[segment] + salt
        order = np.argsort(
            run_ids.astype(np.min_scalar_type(group_counts.sum())), kind="stable"
        )
        run_starts, run_lengths = runs(run_ids[order])
        window_offsets = (windows - self._in_shard[segment])[order].astype(
            np.min_scalar_type(self._window)
        )
        segment = segment[order[run_starts]]
        salt = salt[order[run_starts]]
        sizes = self._segments.count[segment] + (self._window - 1)
        text = self._text[concat_ranges(self._in_shard[segment], sizes)]
        return pa.record_batch(
            _key_columns(self._keys, self._segments.row[segment])
            | {
                "start": self._in_document[segment],
                "end": self._in_document[segment] + sizes,
                "meeting": self._segments.anchor[segment] + salt,
                "text": from_byte_buffer(text, lengths_to_offsets(sizes)),
                "steps": from_byte_buffer(
                    window_offsets,
                    lengths_to_offsets(run_lengths) * window_offsets.itemsize,
                ),
            }
        )


def _merge_run_groups(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "meeting"):
        yield batch.select([*DOCUMENT_KEY, "start", "end"]).filter(
            batch["steps"].is_null()
        )
        batch = batch.filter(batch["steps"].is_valid())
        group_starts, group_sizes = runs(batch["meeting"].to_numpy())
        for chunk in arrays.slice_by_size(
            group_sizes * (window // 3 + 1), _WINDOWS_PER_SEARCH
        ):
            sorted_runs = batch.slice(
                group_starts[chunk.start], group_sizes[chunk].sum()
            )
            yield pa.record_batch(
                _find_cross_run_duplicates(sorted_runs, group_sizes[chunk], window)
            )


def _find_cross_run_duplicates(
    sorted_runs: pa.RecordBatch, runs_per_group: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    text, text_offsets = to_byte_buffer(sorted_runs["text"])
    window_offsets, run_boundaries = to_byte_buffer(sorted_runs["steps"])
    window_offsets = window_offsets.view(np.min_scalar_type(window))
    run_lengths = np.diff(run_boundaries) // window_offsets.itemsize
    run_ids = parent_indices(run_lengths)
    doc_id, text_hash, run_start = arrays.numbers(sorted_runs, *DOCUMENT_KEY, "start")
    start = run_start[run_ids] + window_offsets

    buffer_offsets = text_offsets[run_ids] + window_offsets
    is_duplicate = np.zeros(len(run_ids), bool)
    window_bytes = sliding_window_view(text, window)[buffer_offsets]
    for later, earlier in merge_runs(window_bytes, run_lengths, runs_per_group):
        # Duplicate input rows emit the same occurrence twice, so ignore self-matches.
        is_duplicate[later] = start[later] != start[earlier]
        for key in (doc_id, text_hash):
            is_duplicate[later] |= key[run_ids[later]] != key[run_ids[earlier]]
    duplicates = np.flatnonzero(is_duplicate)
    duplicates = duplicates[np.argsort(buffer_offsets[duplicates])]
    return _windows_to_spans(
        sorted_runs, run_ids[duplicates], start[duplicates], window
    )


def _windows_to_spans(
    keys: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Merge consecutive windows into spans. The input must be sorted by row and start offset."""
    run_starts, run_lengths = runs(row_idx, start - np.arange(len(start)))
    bounds = {
        "start": start[run_starts],
        "end": start[run_starts] + run_lengths + (window - 1),
    }
    return _key_columns(keys, row_idx[run_starts]) | bounds


def _key_columns(keys: pa.RecordBatch, row_idx: np.ndarray) -> dict[str, np.ndarray]:
    return {name: keys[name].to_numpy()[row_idx] for name in DOCUMENT_KEY}


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in arrays.slice_texts_by_bytes(texts, CHUNK_BYTES):
            yield _remove_spans(texts[chunk], spans[chunk])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's remaining bytes and removed spans, merging any that overlap or touch."""
    data, offsets = to_byte_buffer(texts)
    row_idx = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    start, end = (
        np.sort(row_idx << 32 | bound.to_numpy()) for bound in spans.flatten().flatten()
    )
    is_new_span = start > np.append(-1, end)[:-1]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    row_idx, start, end = start >> 32, start % 2**32, end % 2**32

    boundaries = np.column_stack([start, end]) + offsets[row_idx, None]
    interval_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    span_counts = np.bincount(row_idx, minlength=len(texts))
    cumulative_removed = lengths_to_offsets(end - start)[
        lengths_to_offsets(span_counts)
    ]
    merged_spans = arrays.lists(
        pa.StructArray.from_arrays([start, end], ["start", "end"]), span_counts
    )
    return pa.StructArray.from_arrays(
        [from_byte_buffer(kept_bytes, offsets - cumulative_removed), merged_spans],
        ["kept", "spans"],
    )
