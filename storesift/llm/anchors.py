"""Anchors: compact keys for matching identical byte windows regardless of position.

A window's anchor is its minimiser, the minimum hash of its n-grams. It depends only on the
window's bytes, so identical windows have identical anchors. Adjacent windows usually share an
anchor, so a text has only about one anchor per third of a window length.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storesift.llm.arrays import is_run_start, runs, to_byte_buffer, iter_text_chunks

CHUNK_BYTES = 8 << 20

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Runs of `count` windows that share an `anchor`, starting at byte `start`, in text `row`."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Self:
        """Select segments by index array, boolean mask or slice."""
        return self._make(column[selection] for column in self)


def compute_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Group all windows that fit within one text into segments. Starts are offsets into `data`."""
    num_windows = len(data) - window + 1
    if num_windows <= 0:
        return Segments(*np.zeros((4, 0), np.int64))
    boundaries = np.union1d(offsets, offsets - (window - 1))
    starts, anchors = [], []
    for begin in range(0, num_windows, _WINDOW_BATCH_SIZE):
        hashes, minimisers = _compute_minimisers(
            data[begin : begin + _WINDOW_BATCH_SIZE + window - 1], window
        )
        is_start = is_run_start(minimisers)
        is_start[
            boundaries[slice(*boundaries.searchsorted([begin, begin + len(is_start)]))]
            - begin
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts.append(begin + run_starts)
        anchors.append(hashes[minimisers[run_starts] & _POSITION_MASK].view(np.int64))
    start = np.concatenate(starts)
    row = offsets.searchsorted(start, "right") - 1
    segments = Segments(
        row, start, np.diff(start, append=num_windows), np.concatenate(anchors)
    )
    return segments.take(start + window <= offsets[row + 1])


def find_repeated_anchors(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each `text_hash` and `anchor` pair whose anchor repeats within or across texts.

    `times` counts the anchor's occurrences in the text. No other window can be a duplicate unless
    its entire text is. An anchor that repeats within a chunk contributes only one row to the
    cross-chunk comparison, so even a passage found in a third of all documents causes no skew.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, "text", CHUNK_BYTES):
            text_hashes, unique_rows = np.unique(
                chunk["text_hash"].to_numpy(), return_index=True
            )
            segments = compute_segments(
                *to_byte_buffer(chunk["text"].take(unique_rows)), window
            )
            segments = segments.take(np.argsort(segments.anchor, kind="stable"))
            run_starts, run_lengths = runs(segments.anchor, segments.row)
            yield pa.record_batch(
                {
                    "text_hash": text_hashes[segments.row[run_starts]],
                    "anchor": segments.anchor[run_starts],
                    "times": run_lengths,
                    "met": ~is_run_start(segments.anchor[run_starts]),
                    "meets": ~is_run_start(segments.anchor[run_starts][::-1])[::-1],
                }
            )

    schema = "text_hash bigint, anchor bigint, times bigint, met boolean, meets boolean"
    window_spec = Window.partitionBy("anchor", F.when(F.col("met"), F.col("text_hash")))
    in_other_text = F.min("text_hash").over(window_spec) != F.max("text_hash").over(
        window_spec
    )
    return (
        texts_df.select("text_hash", "text")
        .mapInArrow(extract_anchors, schema)
        .withColumn("elsewhere", in_other_text)
        .filter("times > 1 OR met OR meets OR elsewhere")
        .select("text_hash", "anchor", "times")
    )


def _compute_minimisers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes and each window's minimiser, with its position in the low bits."""
    hashes, ngram_size = data.astype(np.uint64), 1
    while 6 * ngram_size <= window:
        scaled = hashes[:-ngram_size] * np.uint64(
            pow(0x9E3779B97F4A7C15, ngram_size, 2**64)
        )
        hashes = scaled + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    minimisers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = ngram_size
    while step := min(span - ngram_size + 1, window - span):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        span = span + step
    return hashes, minimisers
