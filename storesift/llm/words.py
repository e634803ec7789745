"""Whitespace and alphanumeric tokenizers, as column expressions and for Arrow batches in a task.

Both lowercase only A to Z and treat every non-ASCII character as a word character.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from storesift.functions.basics import ColumnOrName
from storesift.llm.arrays import (
    uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)

WHITESPACE_WORD_PATTERN = r"\S+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def tokenize(text: ColumnOrName, pattern: str) -> Column:
    """Extract words in order, using `WHITESPACE_WORD_PATTERN` or `ALPHANUMERIC_WORD_PATTERN`."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as spans of a lowercased byte buffer.

    In `data`, every byte between words is a space. Text i starts at byte `text_offsets[i]`, and
    its words range from `word_offsets[i]` to `word_offsets[i + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes."""
        blocks = uint64_windows(self.data)
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes += self.lengths.view(np.uint64)
        long_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = blocks[self.starts[word_idx] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_idx] - byte_offsets, 8)
        ]
        tail_hashes = mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)


def tokenize_batch(texts: pa.Array, pattern: str) -> Words:
    """Tokenize a batch of texts with the same rules as `tokenize`. Null texts yield no words."""
    raw, offsets = to_byte_buffer(texts)
    data = np.frombuffer(
        raw.tobytes().translate(_build_translation_table(pattern)), np.uint8
    )
    in_word = np.append(data != SPACE, False)
    prev_in_word = np.append(False, in_word[:-1])
    is_boundary = in_word != prev_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Words(data, starts, ends - starts, offsets, np.searchsorted(starts, offsets))


def _build_translation_table(pattern: str) -> bytes:
    """Build a translation table that lowercases letters and maps non-word bytes to spaces."""
    table = bytearray(b" " * 256)
    for match in re.finditer(pattern.encode(), bytes(range(256)).lower()):
        table[match.start() : match.end()] = match[0]
    return bytes(table)
