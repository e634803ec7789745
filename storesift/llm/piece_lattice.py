"""Sample segmentations from the lattice of a SentencePiece vocabulary.

Lattice nodes are byte positions, and edges are the pieces that match between them. Forward
filtering sums the weights of all paths into each node. Backward sampling then picks each incoming
edge by its share of that sum, which draws complete paths in proportion to their weight.

No piece can span a byte pair that is absent from the vocabulary, so a text's lattice splits into
short runs, mostly words. Each distinct run in a batch is filtered once and sampled per occurrence.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from storesift.llm.arrays import (
    from_byte_buffer,
    lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    to_byte_buffer,
)

# Longer runs, such as a single repeated letter, get a forced piece boundary at this interval.
MAX_RUN_BYTES = 1024

_SPACE_MARK = "▁"
_ROOT = 1
_SHARE_BITS = 30


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces indexed by id, preprocessed for use on executors.

    The byte trie is stored as `arcs` (node, byte, next node), and `piece_at` is the id of the piece
    that ends at each node, or -1. `joins` flags the byte pairs that occur inside a piece.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    arcs: np.ndarray
    piece_at: np.ndarray
    joins: np.ndarray
    prefix: bytes

    @classmethod
    def of(cls, model: bytes) -> Self:
        """Load a serialised model. Raises ValueError if it does not support byte fallback."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_pieces)):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_pieces = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        bytes_by_id = regular_pieces | {
            piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)
        }
        adds_prefix_space = processor.encode("a", out_type=str)[0].startswith(
            _SPACE_MARK
        )
        return cls(
            pa.array([bytes_by_id.get(piece, b"") for piece in ids]),
            _log_probabilities(np.array([processor.get_score(piece) for piece in ids])),
            np.array(byte_pieces, np.int32),
            *_build_trie(regular_pieces),
            b" " if adds_prefix_space else b"",
        )

    def spell(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping special, null and unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = to_byte_buffer(self.spellings.take(valid_ids))
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        decoded = from_byte_buffer(data, offsets[lengths_to_offsets(lengths)])
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), without_prefix, decoded)


class _Edges(NamedTuple):
    last_byte: np.ndarray
    length: np.ndarray
    piece: np.ndarray


class SegmentationSampler:
    """Samples segmentations in proportion to the product of their piece probabilities ** alpha."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self._vocabulary = vocabulary
        self._log_weights = alpha * vocabulary.log_probabilities
        node, byte, next_node = vocabulary.arcs.T
        self._next_node = np.zeros(256 * len(vocabulary.piece_at), np.int32)
        self._next_node[256 * node + byte] = next_node

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample one list of token ids per text, determined only by the text and its unsigned seed."""
        data, offsets = to_byte_buffer(texts)
        if prefix := self._vocabulary.prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(prefix))
            offsets = offsets + lengths_to_offsets(non_empty)
        boundaries = self._run_offsets(data, offsets)
        occurrences = from_byte_buffer(data, boundaries).dictionary_encode()
        run_data, run_offsets = to_byte_buffer(occurrences.dictionary)
        edges, first_edge, cdf = self._filter_forward(run_data, run_offsets)

        # Each random draw is a hash of the text's seed plus the position in the text.
        salts = np.repeat(
            seeds - offsets[:-1].view(np.uint64),
            np.diff(boundaries.searchsorted(offsets)),
        )
        start = boundaries[:-1]
        last_byte = boundaries[1:] - 1
        node = run_offsets[occurrences.indices.to_numpy() + 1] - 1
        piece_ending_at = np.full(len(data), -1, np.int32)
        while len(last_byte):
            draws = mix64(salts + last_byte.view(np.uint64)) >> (64 - _SHARE_BITS)
            sampled_edges = _sample_edges(first_edge[node], cdf, draws.astype(np.int32))
            piece_ending_at[last_byte] = edges.piece[sampled_edges]
            step = edges.length[sampled_edges]
            last_byte, node = last_byte - step, node - step
            active = np.flatnonzero(last_byte >= start)
            start = start[active]
            last_byte = last_byte[active]
            node = node[active]
            salts = salts[active]
        ends = np.flatnonzero(piece_ending_at >= 0)
        return lists(piece_ending_at[ends], np.diff(ends.searchsorted(offsets)))

    def _run_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        is_boundary = ~is_continuation_byte
        is_boundary[1:-1] &= ~self._vocabulary.joins.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        extra_splits = (np.diff(boundaries) - 1) // MAX_RUN_BYTES
        if not extra_splits.any():
            return boundaries
        forced_boundaries = np.repeat(
            boundaries[:-1], extra_splits
        ) + MAX_RUN_BYTES * concat_ranges(1, extra_splits)
        for _ in range(3):
            forced_boundaries += is_continuation_byte[forced_boundaries]
        is_boundary[forced_boundaries] = True
        return np.flatnonzero(is_boundary)

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> _Edges:
        """Find all piece matches per run, longest first, with byte fallback for unknown characters."""
        vocabulary = self._vocabulary
        has_next_byte = np.ones(len(data), bool)
        has_next_byte[offsets[1:] - 1] = False
        is_char_start = data >> 6 != 0b10
        is_char_start[offsets[:-1]] = True
        char_index = np.cumsum(is_char_start, dtype=np.int32)
        is_char_end = np.append(is_char_start[1:], True)
        has_piece = np.zeros(len(data) + 1, bool)

        edge_batches = []
        last_byte = np.arange(len(data))
        node = np.full(len(data), _ROOT, np.int32)
        for length in count(1):
            node = self._next_node.take(256 * node + data[last_byte])
            piece = vocabulary.piece_at.take(node)
            matches = np.flatnonzero(piece >= 0)
            end = last_byte[matches]
            edge_batches.append(
                (end, np.full(len(end), length, np.int16), piece[matches])
            )
            if length <= 4:
                is_single_char = (
                    char_index[end] == char_index[end - (length - 1)]
                ) & is_char_end[end]
                has_piece[char_index[end[is_single_char]]] = True
            active = np.flatnonzero((node > 0) & has_next_byte[last_byte])
            if not len(active):
                break
            last_byte = last_byte[active] + 1
            node = node[active]
        fallback = np.flatnonzero(~has_piece.take(char_index))
        edge_batches.insert(
            0,
            (
                fallback,
                np.ones(len(fallback), np.int16),
                vocabulary.byte_pieces[data[fallback]],
            ),
        )
        return _Edges(*map(np.concatenate, zip(*reversed(edge_batches), strict=True)))

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[_Edges, np.ndarray, np.ndarray]:
        """Return the edges grouped by last byte, each byte's first edge index, and each group's CDF.

        Vectorised across all runs, advancing one byte per step.
        """
        edges = self._edges(data, offsets)
        depth = concat_ranges(0, np.diff(offsets)).astype(np.int16)[edges.last_byte]
        order = np.argsort(edges.last_byte, kind="stable")
        order = order[np.argsort(depth[order], kind="stable")]
        edges = _Edges(*(column[order] for column in edges))

        log_total = np.zeros(len(data))
        first_edge = np.zeros(len(data), np.int32)
        cdf = np.empty(len(order), np.int32)
        for start, size in zip(*runs(depth[order]), strict=True):
            step = slice(start, start + size)
            last_byte, length, piece = (column[step] for column in edges)
            prev_log_total = np.where(
                length > depth[order[start]], 0, log_total[last_byte - length]
            )
            group_starts, counts = runs(last_byte)
            log_total[last_byte[group_starts]], cdf[step] = _normalise(
                prev_log_total + self._log_weights.take(piece), group_starts, counts
            )
            first_edge[last_byte[group_starts]] = start + group_starts
        return edges, first_edge, cdf


def _normalise(
    log_weights: np.ndarray, group_starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's log-sum-exp and its CDF, scaled to 2 ** `_SHARE_BITS`.

    The CDF is accumulated in integers so that rounding does not depend on the rest of the batch.
    """
    max_log_weights = np.maximum.reduceat(log_weights, group_starts)
    weights = np.exp(log_weights - np.repeat(max_log_weights, counts))
    totals = np.add.reduceat(weights, group_starts)
    cumulative = lengths_to_offsets(
        (weights * np.repeat(2**_SHARE_BITS / totals, counts)).astype(np.int64)
    )
    cdf = cumulative[1:] - np.repeat(cumulative[group_starts], counts)
    cdf[group_starts + counts - 1] = 2**_SHARE_BITS
    return max_log_weights + np.log(totals), cdf


def _sample_edges(
    first_edges: np.ndarray, cdf: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Scan from each of `first_edges` and return the first edge whose CDF value exceeds the draw."""
    sampled_edges = first_edges.astype(np.int64)
    pending = np.flatnonzero(draws >= cdf[sampled_edges])
    while len(pending):
        sampled_edges[pending] += 1
        pending = pending[draws[pending] >= cdf[sampled_edges[pending]]]
    return sampled_edges


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or apply Zipf's law for BPE models, which store only ranks."""
    if np.any(scores != np.round(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


def _build_trie(
    bytes_by_id: dict[int, bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, arcs = {b"": _ROOT}, []
    byte_pair_mask = np.zeros(256 * 256, bool)
    for piece_bytes in bytes_by_id.values():
        for end in range(1, len(piece_bytes) + 1):
            if (path := piece_bytes[:end]) not in nodes:
                nodes[path] = _ROOT + len(nodes)
                arcs.append((nodes[path[:-1]], path[-1], nodes[path]))
                byte_pair_mask[int.from_bytes(path[-2:])] |= end > 1
    piece_at = np.full(_ROOT + len(nodes), -1, np.int32)
    piece_at[[nodes[piece_bytes] for piece_bytes in bytes_by_id.values()]] = list(
        bytes_by_id
    )
    return np.array(arcs, np.int32), piece_at, byte_pair_mask
