"""Per-task scoring for `get_top_items`: one block of voters against one shard of items.

Long lists shared by many voters are stored in a dense matrix. It is multiplied one strip of items
at a time, skipping voters whose score threshold exceeds the strip's upper bound. The remaining
lists are treated as sparse and summed vote by vote. Approximate float32 products are used only to
prune items, with a margin for rounding error; the remaining candidates are scored exactly.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unlike floating-point sums, fixed-point sums do not depend on row order.
FIXED_POINT_SCALE = 10**12

# These limit task memory and choose between dense and sparse scoring. Results are unaffected.
MAX_DENSE_LISTS = 512
_CELLS_PER_VOTE = 4096
_STRIP_WIDTH = 2048
_VOTERS_PER_BATCH = 512
_VOTES_PER_BATCH = 1 << 19


def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's voters into a single row of flat arrays."""
    if batches := list(batches):
        (voters,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        interests = voters["interests"].flatten()
        yield _to_single_row_batch(
            voters=voters["voter"],
            bars=voters["bar"].cast(pa.int64()),
            heads_suffice=voters["heads_suffice"],
            interest_counts=voters["interests"].value_lengths(),
            interests=interests.field("list"),
            factors=interests.field("factor").cast(pa.float64()),
            veto_counts=voters["vetoes"].value_lengths(),
            vetoes=voters["vetoes"].flatten(),
        )


def pack_shard(entries: pa.Table) -> pa.Table:
    """Pack a shard into a single row of flat arrays, sorted by list with head entries first."""
    entries = entries.sort_by([("list", "ascending"), ("in_head", "descending")])
    items, lists = (
        entries[name].combine_chunks().dictionary_encode("encode")
        for name in ("item", "list")
    )
    batch = _to_single_row_batch(
        items=items.dictionary,
        lists=lists.dictionary,
        lengths=np.bincount(lists.indices).astype(np.int32),
        head_lengths=np.bincount(lists.indices, entries["in_head"].to_numpy()).astype(
            np.int32
        ),
        listed=items.indices,
        weights=entries["weight"].combine_chunks().cast(pa.float64()),
    )
    return pa.table(batch)


class Tile:
    """Scores one block of voters against one shard of items.

    A cell is the flat index of a (voter, item) pair: voter index * shard width + item index.
    """

    def __init__(self, arrays: dict[str, pa.Array], count: int):
        self._count = count
        self._voters = arrays["voters"]
        self._width = len(arrays["items"])
        names = (
            "bars",
            "heads_suffice",
            "lengths",
            "head_lengths",
            "listed",
            "weights",
        )
        self._bars, self._shallow, lengths, head_lengths, entry_items, self._weights = (
            np.asarray(arrays[name]) for name in names
        )
        voter, lists, matched = _index_known_values(
            arrays, "interests", "interest_counts", arrays["lists"]
        )
        factors = np.asarray(arrays["factors"])[matched]

        vote_counts = np.bincount(lists, minlength=len(lengths)) * lengths
        dense_idx = np.flatnonzero(
            vote_counts * _CELLS_PER_VOTE >= len(self._voters) * self._width
        )
        dense_idx = dense_idx[np.argsort(-vote_counts[dense_idx])[:MAX_DENSE_LISTS]]
        list_to_column = np.full(len(lengths), -1)
        list_to_column[dense_idx] = np.arange(len(dense_idx))
        offsets = np.cumsum(lengths) - lengths
        column, entry = _expand_ranges(offsets[dense_idx], lengths[dense_idx])

        # Reindex items by descending total dense score, so that later strips are easier to prune.
        factor_sum = np.bincount(lists, factors, len(lengths))[dense_idx]
        order = np.argsort(
            -np.bincount(
                entry_items[entry],
                factor_sum[column] * self._weights[entry],
                self._width,
            )
        )
        self._items = arrays["items"].take(order)
        self._listed = np.argsort(order)[entry_items]
        self._matrix = np.zeros((self._width, len(dense_idx)))
        self._matrix[self._listed[entry], column] = self._weights[entry]
        self._present = np.zeros(self._matrix.shape, bool)
        self._present[self._listed[entry], column] = True
        self._rounded = self._matrix.astype(np.float32)
        bounds = [0]
        while bounds[-1] < self._width:
            bounds.append(
                min(2 * bounds[-1] + 32, bounds[-1] + _STRIP_WIDTH, self._width)
            )
        self._strips = list(pairwise(bounds))
        self._strip_of = np.repeat(np.arange(len(self._strips)), np.diff(bounds))
        self._peaks = np.array(
            [self._rounded[a:b].max(axis=0) for a, b in self._strips]
        )

        # For `heads_suffice` voters, dense list heads supply candidates but add no sparse score.
        is_dense = list_to_column[lists] >= 0
        depths = np.where(
            is_dense, head_lengths[lists] * self._shallow[voter], lengths[lists]
        )
        self._dense = _filter_columns(is_dense, voter, list_to_column[lists], factors)
        voter, lists, *scans = _filter_columns(
            depths > 0, voter, lists, depths, factors * ~is_dense
        )
        self._sparse = voter, offsets[lists], head_lengths[lists], *scans
        self._votes = np.bincount(voter, scans[0], len(self._voters))
        self._vetoes = _index_known_values(
            arrays, "vetoes", "veto_counts", self._items
        )[:2]

    def contenders(self) -> Iterator[pa.RecordBatch]:
        """Yield each voter's top items that meet the voter's score threshold, including ties.

        Each batch has the columns `voter`, `item` and `units` (the fixed-point score).
        """
        for voter_slice in _batch_slices(
            self._votes + _VOTES_PER_BATCH // _VOTERS_PER_BATCH
        ):
            dense_voters, columns, factors = dense = _slice_by_voters(
                voter_slice, *self._dense
            )
            counts = np.bincount(
                dense_voters, minlength=voter_slice.stop - voter_slice.start
            )
            sparse_cells, sparse_scores = self._sparse_sums(voter_slice)
            cells, scores = self._screen(
                voter_slice, dense, sparse_cells, sparse_scores
            )
            # Track list membership separately, since a score of 0 does not imply absence.
            is_listed = sparse_cells[sparse_cells.searchsorted(cells)] == cells
            voter, item = np.divmod(cells, self._width)
            offsets = np.cumsum(counts) - counts
            for chunk in _batch_slices(counts[voter]):
                cell, pos = _expand_ranges(offsets[voter[chunk]], counts[voter[chunk]])
                entry = item[chunk][cell], columns[pos]
                np.add.at(
                    scores[chunk],
                    cell,
                    _fixed_point_scores(factors[pos], self._matrix[entry]),
                )
                is_listed[chunk][cell[self._present[entry]]] = True
            voter, item, scores = _filter_columns(is_listed, voter, item, scores)
            thresholds = self._raised(self._bars[voter_slice], voter, scores)
            voter, item, scores = _filter_columns(
                scores >= thresholds[voter], voter + voter_slice.start, item, scores
            )
            output_arrays = [
                self._voters.take(voter),
                self._items.take(item),
                pa.array(scores),
            ]
            yield pa.record_batch(output_arrays, names=["voter", "item", "units"])

    def _sparse_sums(self, voter_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted cells with sparse votes and their scores, using -1 for excluded cells.

        A trailing sentinel cell past the last voter keeps `searchsorted` results in bounds.
        """
        voter, offsets, head_lengths, depths, factors = _slice_by_voters(
            voter_slice, *self._sparse
        )
        veto_voter, veto_item = _slice_by_voters(voter_slice, *self._vetoes)
        scan, entry = _expand_ranges(offsets, depths)
        voted_cells = voter[scan] * self._width + self._listed[entry]
        excluded = np.append(
            veto_voter * self._width + veto_item, len(self._voters) * self._width
        )
        cells, inverse = np.unique(
            np.append(voted_cells, excluded), return_inverse=True
        )
        scores = np.zeros(len(cells), np.int64)
        is_eligible = np.zeros(len(cells), bool)
        np.add.at(
            scores,
            inverse[: len(scan)],
            _fixed_point_scores(factors[scan], self._weights[entry]),
        )
        stops = offsets + np.where(
            self._shallow[voter_slice][voter], head_lengths, depths
        )
        is_eligible[inverse[: len(scan)][entry < stops[scan]]] = True
        is_eligible[inverse[len(scan) :]] = False
        return cells, np.where(is_eligible, scores, -1)

    def _screen(
        self,
        voter_slice: slice,
        dense: list[np.ndarray],
        cells: np.ndarray,
        sparse_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cells for each voter's top k, with their sparse scores."""
        factors = np.zeros(
            (voter_slice.stop - voter_slice.start, self._matrix.shape[1]), np.float32
        )
        factors[dense[0], dense[1]] = dense[2] * FIXED_POINT_SCALE
        upper_bounds = factors @ self._peaks.T
        eligible, sums = _filter_columns(sparse_scores >= 0, cells, sparse_scores)
        voter, item = np.divmod(eligible, self._width)
        thresholds = self._raised(self._safe(self._bars[voter_slice]), voter, sums)

        candidates = np.zeros(0, np.int64)
        scores = np.zeros(0, np.float32)
        full_scan = ~self._shallow[voter_slice]
        for strip, (start, stop) in enumerate(self._strips):
            active_voters = np.flatnonzero(
                full_scan & (upper_bounds[:, strip] >= thresholds)
            )
            if len(active_voters):
                product = factors[active_voters] @ self._rounded[start:stop].T
                hits = np.flatnonzero(
                    product >= thresholds[active_voters, None].astype(np.float32)
                )
                row, column = np.divmod(hits, stop - start)
                new_cells = active_voters[row] * self._width + start + column
                pos = cells.searchsorted(new_cells)
                sparse_part = np.where(cells[pos] == new_cells, sparse_scores[pos], 0)
                candidates = np.append(candidates, new_cells[sparse_part >= 0])
                scores = np.append(
                    scores, (product.ravel()[hits] + sparse_part)[sparse_part >= 0]
                )
                thresholds = self._raised(thresholds, candidates // self._width, scores)
                candidates, scores = _filter_columns(
                    scores >= thresholds[candidates // self._width], candidates, scores
                )
        candidates = candidates[cells[cells.searchsorted(candidates)] != candidates]
        eligible, sums = _filter_columns(
            sums + upper_bounds[voter, self._strip_of[item]] >= thresholds[voter],
            eligible,
            sums,
        )
        return np.append(eligible, candidates), np.append(
            sums, np.zeros_like(candidates)
        )

    def _raised(
        self, thresholds: np.ndarray, voter: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the thresholds raised to just below each voter's k-th highest score."""
        voter, scores = _filter_columns(scores > thresholds[voter], voter, scores)
        counts = np.bincount(voter, minlength=len(thresholds))
        has_k = counts >= max(self._count, 1)
        # Non-negative floats sort in the same order as their bit patterns.
        sorted_keys = np.sort(
            voter << 32 | np.abs(scores).astype(np.float32).view(np.uint32)
        )
        kth_bits = sorted_keys[np.cumsum(counts)[has_k] - max(self._count, 1)].astype(
            np.uint32
        )
        thresholds = thresholds.astype(np.float64)
        thresholds[has_k] = np.maximum(
            thresholds[has_k], self._safe(kth_bits.view(np.float32))
        )
        return thresholds

    def _safe(self, scores: np.ndarray) -> np.ndarray:
        """Lower the scores by the worst-case rounding error when comparing two sums."""
        num_terms = self._matrix.shape[1] + 4
        return scores.astype(np.float64) * (1 - num_terms * 2.0**-22) - 2 * num_terms


def _to_single_row_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    arrays = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in columns.values()
    ]
    return pa.record_batch(arrays, names=list(columns))


def _index_known_values(
    arrays: dict[str, pa.Array],
    values_key: str,
    counts_key: str,
    known_values: pa.Array,
) -> list[np.ndarray]:
    """Look up the voters' values in `known_values`, dropping those without a match.

    Return the voter index, index in `known_values` and original index of each match.
    """
    positions = pc.index_in(arrays[values_key], known_values).fill_null(-1).to_numpy()
    voter = np.repeat(np.arange(len(arrays[counts_key])), arrays[counts_key].to_numpy())
    return _filter_columns(positions >= 0, voter, positions, np.arange(len(positions)))


def _fixed_point_scores(factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (factors * weights * FIXED_POINT_SCALE).astype(np.int64)


def _filter_columns(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [column[indices] for column in columns]


def _slice_by_voters(
    voter_slice: slice, voter: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Select `voter_slice` from columns sorted by voter, rebasing the voter indices to 0."""
    row_slice = slice(*voter.searchsorted([voter_slice.start, voter_slice.stop]))
    return [
        voter[row_slice] - voter_slice.start,
        *(column[row_slice] for column in columns),
    ]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def _batch_slices(votes: np.ndarray) -> list[slice]:
    """Split rows into batches of approximately _VOTES_PER_BATCH votes."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(votes) - votes) // _VOTES_PER_BATCH, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(votes)])]
