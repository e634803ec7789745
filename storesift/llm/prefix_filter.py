"""Generate candidate pairs of lines with similar word sets, without an all-pairs comparison.

Every set is sorted in one global order, rare words first. Two sets can reach a Jaccard threshold
only if their prefixes share a word (prefix filter), enough words remain after it (positional filter)
and their sizes are similar (length filter). Two more exact checks prune false positives before the
shuffle: a pair's parity bitmaps must be close in Hamming distance, and long lines, whose bitmaps are
less selective, must share several prefix words. None of the filters produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storesift.llm import arrays
from storesift.llm.arrays import (
    numbers,
    is_run_start,
    parent_indices,
    concat_ranges,
    runs,
)
from storesift.llm.task_sums import sum_over_partitions
from storesift.llm.words import ALPHANUMERIC_WORD_PATTERN, tokenize_batch

FREQUENCY_BUCKETS = 1 << 22
CHUNK_BYTES = 1 << 18
# A pair must share one extra prefix word per this many distinct words in the smaller line.
WORDS_PER_EXTRA_HIT = 128
FEW_CANDIDATES = 8
# Longer posting lists are first searched in shards of this size, enough to detect a large cluster.
HOT_LIST_LENGTH = 512

SET_KEY = ["word_sum", "parity_low", "parity_high", "size"]
CANDIDATE_SCHEMA = (
    "doc_id bigint, line_no int, other_id bigint, other_line int,"
    " place int, distance int, needed_hits int, partial boolean"
)

# A token is a word's global sort key: its frequency level followed by 40 bits of its hash.
_HASH_BITS, _LEVEL_BITS = 40, 8
_PAIR_BATCH_SIZE = 1 << 16


def min_token_for_count(count: np.ndarray | int) -> np.ndarray:
    """Return the smallest possible token for a word with at least `count` corpus occurrences."""
    level = np.minimum(6 * np.log2(np.maximum(count, 1)), 2**_LEVEL_BITS - 1)
    return level.astype(np.int64) << _HASH_BITS


def build_frequency_sketch(lines: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the words in `line` by hash bucket and quantise the counts to one-byte frequency levels.

    Hash collisions overestimate frequencies, which costs time but never drops a match.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_buckets, np.float32)
        for chunk in arrays.iter_text_chunks(batches, "line", CHUNK_BYTES):
            hashes = tokenize_batch(chunk["line"], ALPHANUMERIC_WORD_PATTERN).hashes()
            np.add.at(counts, _bucket_index(hashes, n_buckets), np.float32(1))
        return counts

    counts = sum_over_partitions(
        lines.select("line"), count_words, n_buckets, np.float32
    )
    return (min_token_for_count(counts) >> _HASH_BITS).astype(np.uint8)


@dataclass(frozen=True)
class PrefixFilter:
    """Candidate filters for a Jaccard threshold, implemented in integer arithmetic."""

    threshold: Fraction

    def sketch(self, lines: pa.RecordBatch, levels: np.ndarray) -> pa.RecordBatch:
        """Replace `line` with the `SET_KEY` and `prefix` columns, dropping lines with no words.

        `next_token` is the first token after the prefix, or 0 if there is none.
        """
        words = tokenize_batch(lines["line"], ALPHANUMERIC_WORD_PATTERN)
        hashes = words.hashes()
        tokens = (
            levels[_bucket_index(hashes, len(levels))].astype(np.uint64) << _HASH_BITS
        )
        tokens |= hashes >> (64 - _HASH_BITS)
        line_ids = parent_indices(words.counts)
        order = np.argsort(
            line_ids.view(np.uint64) << (_HASH_BITS + _LEVEL_BITS) | tokens
        )
        distinct = order[is_run_start(line_ids, tokens[order])]
        line_ids = line_ids[distinct]
        tokens = tokens[distinct]
        hashes = hashes[distinct]

        starts, sizes = runs(line_ids)
        bit = np.uint64(1) << (hashes & 63)
        parity_high = np.bitwise_xor.reduceat(bit * (hashes >> 6 & 1), starts)
        prefix_lengths = np.minimum(
            sizes, self._spare(sizes, self._least_size(sizes)) + 1
        )
        next_tokens = tokens.take(starts + prefix_lengths, mode="clip") * (
            prefix_lengths < sizes
        )
        passthrough = lines.drop_columns("line").take(line_ids[starts])
        return pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns, strict=True))
            | {
                "word_sum": np.add.reduceat(hashes, starts).view(np.int64),
                "parity_low": (np.bitwise_xor.reduceat(bit, starts) ^ parity_high).view(
                    np.int64
                ),
                "parity_high": parity_high.view(np.int64),
                "size": sizes,
                "prefix": arrays.lists(
                    tokens[concat_ranges(starts, prefix_lengths)].view(np.int64),
                    prefix_lengths,
                ),
                "next_token": next_tokens.view(np.int64),
            }
        )

    def few_candidates(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Pair each entry with the earlier entries in its posting list that pass the filters.

        The batch must contain whole lists. An entry with more than FEW_CANDIDATES candidates, or
        whose list is flagged `cut`, gets only its best candidate (itself if there is none), marked
        `partial`. An entry that exceeds the limit in its own shard of a long list skips the others.
        """
        by_position = np.lexsort(numbers(entries, "line_no", "doc_id"))
        position = np.argsort(by_position)
        best = np.iinfo(np.int32).max << 32 | position
        counts, candidates = np.zeros(len(entries), np.int64), np.zeros(
            (3, 0), np.int64
        )
        list_id, is_cut = numbers(entries, "list_id", "cut")
        _, lengths = runs(list_id)
        n_shards = np.repeat(-(-lengths // HOT_LIST_LENGTH), lengths)
        shard = (
            parent_indices(lengths) * len(entries) + np.arange(len(entries)) % n_shards
        )

        def iter_candidate_pairs() -> Iterator[tuple[np.ndarray, ...]]:
            yield from self._pairs(entries, shard)
            is_query = (n_shards > 1) & ~is_cut & (counts <= FEW_CANDIDATES)
            if is_query.any():
                for later, earlier, distance in self._pairs(entries, list_id, is_query):
                    cross_shard = shard[later] != shard[earlier]
                    yield later[cross_shard], earlier[cross_shard], distance[
                        cross_shard
                    ]

        for later, earlier, distance in iter_candidate_pairs():
            np.minimum.at(best, later, distance << 32 | position[earlier])
            counts += np.bincount(later, minlength=len(entries))
            candidates = np.hstack([candidates, [later, earlier, distance]])
            candidates = candidates[:, counts[candidates[0]] <= FEW_CANDIDATES]
        partial = (counts > FEW_CANDIDATES) | is_cut
        best_pairs = (
            np.flatnonzero(partial),
            by_position[best[partial] % 2**32],
            best[partial] >> 32,
        )
        complete = _rows(entries, *candidates[:, ~partial[candidates[0]]])
        return pa.concat_batches([complete, _rows(entries, *best_pairs, partial=True)])

    def all_candidates(self, entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Pair each query entry (`asks`) with all earlier non-query candidates in its posting list."""
        list_id, is_query = numbers(entries, "list_id", "asks")
        for later, earlier, distance in self._pairs(entries, list_id, is_query):
            non_query = ~is_query[earlier]
            yield _rows(
                entries, later[non_query], earlier[non_query], distance[non_query]
            )

    def _pairs(
        self,
        entries: pa.RecordBatch,
        group_ids: np.ndarray,
        is_query: np.ndarray | bool = True,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (later index, earlier index, Hamming distance) arrays for pairs that pass the filters.

        Both entries are in the same group, and the later one is a query. Two non-query entries are
        never compared.
        """
        (size,) = numbers(entries, "size")
        sort_key = np.unique(group_ids, return_inverse=True)[1] << 32 | size
        order = np.argsort(sort_key)
        sort_key, size, is_query = (
            sort_key[order],
            size[order],
            np.broadcast_to(is_query, len(size))[order],
        )
        names = ("place", "parity_low", "parity_high", "doc_id", "line_no")
        prefix_pos, low, high, doc_id, line_no = (
            column[order] for column in numbers(entries, *names)
        )
        low, high = low.view(np.uint64), high.view(np.uint64)

        # Each entry probes only sets of equal or smaller size, so a shorter index prefix is enough.
        in_index_prefix = prefix_pos <= self._spare(size, self._least_overlap(2 * size))
        numerator, denominator = self.threshold.as_integer_ratio()
        max_size = (
            self._spare(size, prefix_pos) * (numerator + denominator) // numerator
            - size
        )
        max_distance = np.minimum(
            2 * size * (denominator - numerator) // (numerator + denominator), 128
        ).astype(np.uint8)

        def probe_index(
            is_probe: np.ndarray, indexed: np.ndarray
        ) -> Iterator[tuple[np.ndarray, ...]]:
            index_keys = sort_key[indexed]
            index_low = low[indexed]
            index_high = high[indexed]
            start = index_keys.searchsorted(sort_key - size + self._least_size(size))
            end = index_keys.searchsorted(sort_key - size + max_size, "right")
            end = np.minimum(end, indexed.searchsorted(np.arange(len(size))))
            counts = np.maximum(end - start, 0) * is_probe
            for chunk in arrays.slice_by_size(counts, _PAIR_BATCH_SIZE):
                pair_counts = counts[chunk]
                candidates = concat_ranges(start[chunk], counts[chunk])
                distance = np.bitwise_count(
                    low[chunk].repeat(pair_counts) ^ index_low[candidates]
                )
                distance += np.bitwise_count(
                    high[chunk].repeat(pair_counts) ^ index_high[candidates]
                )
                matches = np.flatnonzero(
                    distance <= max_distance[chunk].repeat(pair_counts)
                )
                x = chunk.start + pair_counts.cumsum().searchsorted(matches, "right")
                y = indexed[candidates[matches]]
                total_size = size[x] + size[y]
                distance = distance[matches].astype(np.int64)
                within_bound = distance <= total_size - 2 * self._least_overlap(
                    total_size
                )
                if within_bound.any():
                    yield x[within_bound], y[within_bound], distance[within_bound]

        for is_probe, is_indexed in (
            (is_query, in_index_prefix),
            (~is_query, in_index_prefix & is_query),
        ):
            for x, y, distance in (
                probe_index(is_probe, is_indexed.nonzero()[0]) if is_probe.any() else ()
            ):
                same_document = doc_id[x] == doc_id[y]
                for later, earlier in ((x, y), (y, x)):
                    is_later_line = same_document & (line_no[later] > line_no[earlier])
                    is_valid = is_query[later] & (
                        is_later_line | (doc_id[later] > doc_id[earlier])
                    )
                    yield order[later[is_valid]], order[earlier[is_valid]], distance[
                        is_valid
                    ]

    def _least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap with it."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _least_overlap(self, total_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-total_size * numerator // (numerator + denominator))

    @staticmethod
    def _spare(size: np.ndarray, overlap_or_position: np.ndarray) -> np.ndarray:
        """Return the maximum hit position for an overlap, or the maximum overlap for a position."""
        return size - overlap_or_position + size // WORDS_PER_EXTRA_HIT


def _bucket_index(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _rows(
    entries: pa.RecordBatch,
    later: np.ndarray,
    earlier: np.ndarray,
    distance: np.ndarray,
    partial: bool = False,
) -> pa.RecordBatch:
    doc_id, line_no, size = numbers(entries, "doc_id", "line_no", "size")
    extra_hits = np.minimum(size[later], size[earlier]) // WORDS_PER_EXTRA_HIT
    return pa.record_batch(
        {
            "doc_id": doc_id[later],
            "line_no": line_no[later],
            "other_id": doc_id[earlier],
            "other_line": line_no[earlier],
            "place": entries["place"].take(later),
            "distance": distance.astype(np.int32),
            "needed_hits": (extra_hits + 1).astype(np.int32),
            "partial": np.full(len(later), partial),
        }
    )
