"""A MinHash LSH forest (Bawa, Condie and Ganesan) over the shingle sets of texts.

Each tree assigns a set a path of MinHash labels. Two sets agree on a label with probability equal
to their Jaccard similarity. A tree is stored as its sorted leaves, forming an implicit trie in
which leaves with a common prefix are contiguous. Each leaf therefore only needs the length of its
common prefix with the previous leaf, and sets sharing a prefix are linked in a chain rather than
pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.llm import arrays
from storesift.llm.arrays import mix64, lengths_to_offsets
from storesift.llm.words import WHITESPACE_WORD_PATTERN, tokenize_batch
from storesift.operators.ordered import OrderedGroups
from storesift.sources.scratch import stage

CHUNK_BYTES = 1 << 18

# A path has a `stem` (hash of the prefix every match must share) and a `twig` (bit-packed suffix).
_TWIG_LABELS, _LABEL_BITS = 4, 15
# 1-bit MinHash rarely underestimates the true similarity by more than this margin.
_ESTIMATE_MARGIN = 0.05


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and the shingle count per text.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    words = tokenize_batch(texts, WHITESPACE_WORD_PATTERN)
    padded = np.insert(words.hashes(), np.repeat(words.word_offsets[1:], width - 1), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[offset : offset + len(window_hashes)]
        )
    counts = np.maximum(words.counts - (width - 1), np.minimum(words.counts, 1))
    starts = words.word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    return mix64(window_hashes[arrays.concat_ranges(starts, counts)]), counts


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds each pair at or above `threshold` with probability `recall`.

    With `stop_early`, the recall target only holds in aggregate: in a corpus of many close
    duplicates, pairs near the threshold are found less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.9999
    stop_early: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingles need a word"
            )
        if self.recall_at(1) < self.recall:
            raise ValueError("this recall needs more trees")

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares `depth` labels in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def stem_labels(self) -> int:
        """The longest prefix length that meets the recall target for pairs at the threshold."""
        return max(
            depth for depth in range(1, 17) if self.recall_at(depth) >= self.recall
        )

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Return each row's key, `size` in shingles, `fingerprint`, `stems`, `twigs` and `bits`.

        Texts with the same shingles have the same fingerprint. Texts without words are dropped.
        """

        def sketch_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                self.sketch_batch, arrays.iter_text_chunks(batches, "text", CHUNK_BYTES)
            )

        return texts.mapInArrow(
            sketch_chunks,
            "doc_id bigint, text_hash bigint, size bigint, fingerprint binary,"
            " stems array<bigint>, twigs array<bigint>, bits array<bigint>",
        )

    def candidate_chains(self, sketches: DataFrame, work_dir: str) -> DataFrame:
        """Return edges (`a`, `b`) that chain the distinct fingerprints under each matched prefix.

        Prefixes are shortened until the recall target is met. The per-pair guarantee requires
        matching on the stem alone, regardless of estimated similarity or the rest of the corpus.
        """
        neighbours = self._neighbours(sketches)
        if not self.stop_early:
            return stage(neighbours.select("a", "b"), work_dir)
        neighbours = stage(self._with_promise(neighbours, sketches), work_dir)
        # Collects only one row per prefix length.
        counts_by_depth = dict(
            neighbours.filter("promising").groupBy("depth").count().collect()
        )
        return neighbours.filter(
            F.col("depth") >= self.needed_depth(counts_by_depth)
        ).select("a", "b")

    def needed_depth(self, counts_by_depth: dict[int, int]) -> int:
        """Return the longest prefix length that meets the recall target.

        `counts_by_depth` counts the `promising` pairs by their longest common prefix. A corpus of
        close duplicates stops early. With many pairs near the threshold, or too few pairs for an
        estimate, this falls back to the stem length, where the target holds for every pair.
        """
        depth = self.stem_labels + _TWIG_LABELS
        cumulative_count = 0
        while depth > self.stem_labels:
            cumulative_count += counts_by_depth.get(depth, 0)
            coverage = cumulative_count / (sum(counts_by_depth.values()) + 1)
            if coverage * self.recall_at(self.stem_labels) >= self.recall:
                break
            depth -= 1
        return depth

    def _neighbours(self, sketches: DataFrame) -> DataFrame:
        """Pair adjacent leaves under each stem, with their longest common prefix as `depth`."""
        paths = F.inline(F.arrays_zip("stems", "twigs")).alias("stem", "twig")
        rows = sketches.select("fingerprint", paths)
        leaves = OrderedGroups.of(rows, ["stem"], ["twig", "fingerprint"])
        adjacent = leaves.with_previous("left", F.struct("twig", "fingerprint")).rows
        suffix_xor = F.col("twig").bitwiseXOR(F.col("left.twig"))
        shared_labels = sum(
            (suffix_xor < 1 << n * _LABEL_BITS).cast("int") for n in range(_TWIG_LABELS)
        )
        pair_cols = ("fingerprint", "left.fingerprint")
        return (
            adjacent.filter(F.col("left").isNotNull())
            .groupBy(F.least(*pair_cols).alias("a"), F.greatest(*pair_cols).alias("b"))
            .agg((F.max(shared_labels) + self.stem_labels).alias("depth"))
        )

    def _with_promise(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Flag pairs as `promising` if their estimated similarity is near or above the threshold."""
        for side in ("a", "b"):
            pairs = pairs.join(
                sketches.select("fingerprint", "bits").toDF(side, f"{side}_bits"), side
            )
        xor_bit_counts = F.zip_with(
            "a_bits", "b_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))
        )
        hamming_distance = F.aggregate(
            xor_bit_counts, F.lit(0), lambda total, count: total + count
        )
        estimated_similarity = 1 - 2 * hamming_distance / (
            self.trees * (self.stem_labels + _TWIG_LABELS)
        )
        is_likely_match = estimated_similarity >= self.threshold - _ESTIMATE_MARGIN
        return pairs.select("a", "b", "depth", is_likely_match.alias("promising"))

    def sketch_batch(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the `sketch` output for one Arrow batch within a task."""
        hashes, counts = hash_shingles(docs["text"], self.shingle_words)
        rows = np.flatnonzero(counts)
        starts = lengths_to_offsets(counts)[rows]
        depth = self.stem_labels + _TWIG_LABELS
        # Multiplying by an odd number permutes the odd 32-bit integers.
        seeds = mix64(np.arange(1, self.trees * depth + 1, dtype=np.uint64))
        odd_hashes = hashes.astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(odd_hashes * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        labels = mix64(np.column_stack(min_hashes) + seeds)

        paths = labels.reshape(len(rows), self.trees, depth)
        shifts = _LABEL_BITS * np.arange(_TWIG_LABELS, dtype=np.uint64)[::-1]
        suffixes = (
            paths[:, :, self.stem_labels :] >> (64 - _LABEL_BITS) << shifts
        ).sum(axis=2)
        bits = np.pad(labels & 1 == 1, [(0, 0), (0, -len(seeds) % 64)])
        hash_sums = np.column_stack(
            [np.add.reduceat(values, starts) for values in (hashes, mix64(hashes))]
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(rows),
                "text_hash": docs["text_hash"].take(rows),
                "size": counts[rows],
                "fingerprint": arrays.from_byte_buffer(
                    hash_sums.ravel(), 16 * np.arange(len(rows) + 1)
                ),
                "stems": _matrix_to_list_array(
                    paths[:, :, : self.stem_labels].sum(axis=2)
                ),
                "twigs": _matrix_to_list_array(suffixes),
                "bits": _matrix_to_list_array(
                    np.packbits(bits, axis=1).view(np.uint64)
                ),
            }
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.lists(
        matrix.ravel().view(np.int64), np.full(len(matrix), matrix.shape[1])
    )
