"""Detect licence declarations in text.

A single Aho-Corasick automaton matches every notice phrase, every versioned identifier and the
`SPDX-License-Identifier` tag. It runs on tokenized text, so matching ignores case, punctuation and
line breaks within a phrase, and its cost is independent of the number of phrases.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from storesift.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    slice_texts_by_bytes,
)
from storesift.llm.corpus import pack_rows, unpack_rows
from storesift.llm.licence_expressions import LICENCES, UNKNOWN, evaluate
from storesift.llm.words import ALPHANUMERIC_WORD_PATTERN, SPACE, Words, tokenize_batch
from storesift.operators.rows import with_columns_no_pushdown

SPDX_TAG = "spdx license identifier"
CHUNK_BYTES = 1 << 20

_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "end_word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)
_TAG_VALUE = re.compile(
    rb"[^\r\n]*?(?=\*/|-->|spdx[\W_]+license|[\r\n]|\Z)", re.IGNORECASE
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Scan each text for licence declarations and add the following columns, without a shuffle.

      n_words      word count, where a word is a run of letters, digits and non-ASCII characters
      findings     every match of a known phrase: its zero-based `word` and `end_word` offsets,
                   the `phrase`, and the corresponding `labels` and `restriction`
      licences     sorted, distinct labels of all findings
      restriction  score from 0 (no conditions found) to 1 (no reuse)

    For an SPDX tag, the rest of the line is evaluated as an expression. Malformed expressions and
    unlisted licences are labelled `unknown`. Tags take precedence over notices, and a licence over
    a bare "all rights reserved". Ties resolve to the highest restriction score.

    Each row is scanned independently and in full, so ids may be null or duplicated. Null text is
    treated as empty and has no findings. Empty input produces empty output. Existing columns with
    the names above are overwritten.
    """
    scan_udf = F.arrow_udf(_scan_batches, from_arrow_type(_SCAN_RESULT_TYPE))
    scanned = with_columns_no_pushdown(
        pack_rows(docs), scan=scan_udf(F.col("row.text").cast("string"))
    )
    findings = F.col("scan.findings")
    return unpack_rows(
        scanned,
        n_words=F.col("scan.n_words"),
        findings=findings,
        licences=F.sort_array(F.array_distinct(F.flatten(findings["labels"]))),
        restriction=_resolve_restriction(findings),
    )


def _resolve_restriction(findings: Column) -> Column:
    def is_longest_match(finding: Column, index: Column) -> Column:
        """Reject suffixes, e.g. "general public license" in "lesser general public license"."""
        return ~F.get(findings, index - 1)["end_word"].eqNullSafe(finding["end_word"])

    def precedence_key(finding: Column) -> Column:
        grants_rights = ~F.array_contains(finding["labels"], "proprietary")
        return F.struct(
            finding["phrase"] == SPDX_TAG,
            grants_rights,
            finding["restriction"].alias("restriction"),
        )

    top_ranked = F.array_max(
        F.transform(F.filter(findings, is_longest_match), precedence_key)
    )
    return F.coalesce(top_ranked["restriction"], F.lit(0.0))


def _scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automaton = _build_automaton()
    for texts in batches:
        for chunk_slice in slice_texts_by_bytes(texts, CHUNK_BYTES):
            yield _scan_texts(texts[chunk_slice], automaton)


def _build_automaton() -> ahocorasick.Automaton:
    labels = {SPDX_TAG: UNKNOWN}
    for label, licence in LICENCES.items():
        normalized_ids = (
            " ".join(re.findall(ALPHANUMERIC_WORD_PATTERN, name.lower()))
            for name in licence.identifiers
        )
        # Single-word identifiers such as MIT cause too many false positives outside an SPDX tag.
        labels |= dict.fromkeys(
            [*licence.notices, *(name for name in normalized_ids if " " in name)], label
        )
    automaton = ahocorasick.Automaton()
    for phrase, label in labels.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_texts(texts: pa.Array, automaton: ahocorasick.Automaton) -> pa.Array:
    """Return each text's word count and findings, ordered by end offset, then longest first."""
    words = tokenize_batch(texts, ALPHANUMERIC_WORD_PATTERN)
    raw_bytes, _ = to_byte_buffer(texts)
    space_offsets = lengths_to_offsets(words.lengths + 1)
    findings = defaultdict(list)
    for match_end, (phrase, label) in automaton.iter(_join_words(words)):
        end_word = np.searchsorted(space_offsets, match_end)
        start_word = end_word - len(phrase.split())
        text_idx = np.searchsorted(words.word_offsets, start_word, "right") - 1
        if end_word > words.word_offsets[text_idx + 1]:
            continue
        terms = [label], LICENCES[label].restriction
        if phrase == SPDX_TAG:
            tag_end = words.starts[end_word - 1] + words.lengths[end_word - 1]
            terms = (
                _parse_spdx_tag(raw_bytes[tag_end : words.text_offsets[text_idx + 1]])
                or terms
            )
        word_offset = words.word_offsets[text_idx]
        findings[text_idx].append(
            (start_word - word_offset, end_word - word_offset, phrase, *terms)
        )
    findings_array = pa.array(
        [findings[text_idx] for text_idx in range(len(texts))], pa.list_(_FINDING_TYPE)
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), findings_array], fields=list(_SCAN_RESULT_TYPE)
    )


def _join_words(words: Words) -> str:
    """Join all words with one space before, between and after them, one character per byte."""
    delimited = np.insert(words.data, words.text_offsets, SPACE)
    is_word_byte = delimited != SPACE
    return (
        delimited[is_word_byte | np.append(True, is_word_byte[:-1])]
        .tobytes()
        .decode("latin-1")
    )


def _parse_spdx_tag(rest_of_text: np.ndarray) -> tuple[list[str], float] | None:
    expression = bytes(_TAG_VALUE.match(rest_of_text.data)[0]).decode("latin-1")
    try:
        terms = evaluate(expression)
    except ValueError:
        return None
    return sorted(terms.labels), terms.restriction
