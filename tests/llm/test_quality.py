"""Tests for document quality metrics, filtering policies and rule ablations."""

import re
from collections import Counter

import pytest

from storesift.llm import quality
from storesift.llm.queries import quality_ablations, quality_verdicts
from tests.llm.support import (
    make_documents,
    preserves_extra_columns,
    edge_case_rows,
    physical_plan,
    random_text,
    read_sample_rows,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = random_text("clean", 80) + "."
# Synthetic texts, mapped to the standard policy rules they fail (empty if they pass).
QUALITY_RULE_CASES = {
    CLEAN_TEXT: "",
    random_text("fifty", 50): "",
    random_text("fifty", 49): "too_short",
    "spam " * 80: "repetitive",
    CLEAN_TEXT.replace(" ", " | "): "symbol_heavy",
    CLEAN_TEXT.replace("w", "LOUD"): "shouting",
    CLEAN_TEXT.replace("w", "w" * 30): "odd_word_length",
    "\n".join(
        f"{random_text(n, 2)}\nmenu-bar-at-the-top" for n in range(30)
    ): "duplicate_line_text",
}


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_and_policy_results_including_edge_cases(spark):
    repetitive_rows = [
        (100 + n, random_text(n, n, vocabulary=4).replace("w0", "\n"))
        for n in range(60)
    ]
    rows = [*enumerate(QUALITY_RULE_CASES), *repetitive_rows, *edge_case_rows()]

    result = quality.apply_policy(
        quality.compute_quality_metrics(make_documents(spark, rows))
    ).collect()

    assert len(result) == len(rows) and preserves_extra_columns(result)
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == by_hand(row["text"])
        assert row["rejected_by"] == QUALITY_RULE_CASES.get(
            row["text"], row["rejected_by"]
        )
        assert row["kept"] == (row["rejected_by"] == "") and (
            row["text"] or not row["kept"]
        )


def test_stricter_policy_requires_only_failure_bits(spark):
    # The insult is synthetic test data.
    rows = [
        (1, CLEAN_TEXT),
        (2, f"you stupid idiot {CLEAN_TEXT}"),
        (3, CLEAN_TEXT.rstrip(".")),
    ]
    metrics = quality.compute_quality_metrics(make_documents(spark, rows)).select(
        "doc_id", "failure_bits"
    )

    result = quality.apply_policy(metrics, quality.STRICT).orderBy("doc_id").collect()

    assert [row["rejected_by"] for row in result] == ["", "insulting", "unfinished"]
    assert metrics.filter(quality.passes_policy(quality.STANDARD)).count() == 3
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.QualityPolicy(4, ("no_such_rule",))


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    plan = physical_plan(
        quality.compute_quality_metrics(docs).filter(
            quality.passes_policy(quality.STANDARD)
        )
    )

    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input(spark):
    metrics = quality.compute_quality_metrics(make_documents(spark, []))
    assert metrics.collect() == []
    assert [
        row["failed_docs"] for row in quality.compute_rule_ablations(metrics).collect()
    ] == [0] * 9


def test_policy_results_and_ablations_on_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    by_id = {row["doc_id"]: row for row in quality_verdicts(spark, data_dir).collect()}

    for doc_id, text in read_sample_rows(data_dir):
        word_count, *_, repeated_word_count = expected = by_hand(text)
        assert tuple(by_id[doc_id][name] for name in METRIC_COLUMNS) == expected
        assert by_id[doc_id]["base_failed"] == (
            word_count < 50 or 2 * repeated_word_count > word_count
        )
    labels = read_sample_rows(data_dir, "labels", ("doc_id", "quality"))
    label_matches = [
        by_id[n]["kept"] == label for n, label in labels if by_id[n]["n_words"] >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)

    def count_passing(rules):
        mask = quality.QualityPolicy(0, tuple(rules)).mask
        return sum(not row["failure_bits"] & mask for row in by_id.values())

    standard_rules = set(quality.STANDARD.rules)
    for row in quality_ablations(spark, data_dir).collect():
        assert row["decided_docs"] == abs(
            count_passing(standard_rules ^ {row.rule}) - count_passing(standard_rules)
        )
