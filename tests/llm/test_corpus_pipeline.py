"""Tests that each pipeline stage is applied, edge cases are handled and output decodes losslessly."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from storesift.llm import pieces
from storesift.llm.corpus import TABLES
from tests.llm.support import (
    to_multiset,
    make_documents,
    mutate_text,
    edge_case_rows,
    random_text,
)

FOOTER = random_text("footer", 12)
ORIGINAL = random_text("original", 200)


def rewrap_text(text, words_per_line):
    words = text.split()
    return "\n".join(
        " ".join(words[n : n + words_per_line])
        for n in range(0, len(words), words_per_line)
    )


def make_documents_with_extras(spark, rows):
    metadata_exprs = [
        "CAST(NULL AS STRING) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    ]
    return make_documents(spark, rows).selectExpr(
        "*", *metadata_exprs, "0 AS removed_lines", "0 AS copies"
    )


@pytest.fixture
def folder(tmp_path):
    empty_labels = {
        "doc_id": pa.array([], pa.int64()),
        "quality": pa.array([], pa.int32()),
    }
    pq.write_table(pa.table(empty_labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_pipeline_end_to_end(spark, folder):
    rows = [
        (1, f"{ORIGINAL}\n{FOOTER}"),
        (2, f"{random_text('second', 80)}\n{mutate_text(FOOTER, 1, 1)}"),
        (3, f"{ORIGINAL}\n{FOOTER}"),
        (4, rewrap_text(mutate_text(ORIGINAL, 2, 1), 20)),
        (5, "spam " * 100),
        *edge_case_rows(),
    ]
    make_documents_with_extras(spark, rows).write.parquet(f"{folder}/documents.parquet")

    result = pieces.decode(
        corpus_pipeline.run(spark, folder), pieces.load_vocabulary()
    ).collect()

    expected_ids = [1, 2, 9005, None, None, 9010, 9011, 9011, -(2**63)]
    assert to_multiset(result, "doc_id") == to_multiset(
        [{"doc_id": doc_id} for doc_id in expected_ids], "doc_id"
    )
    texts = {row["doc_id"]: row["text"] for row in result}
    assert (texts[1], texts[2]) == (rows[0][1], random_text("second", 80))
    assert all(row["lossless"] and row["n_chars"] == len(row["text"]) for row in result)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_blank_rows_with_extra_columns(spark, folder, name, step):
    rows = [(1, None), (2, ""), (2, ""), (None, None), (None, None)]

    result = step(spark, make_documents_with_extras(spark, rows), folder)

    assert len(result.collect()) == (0 if name == "quality_rules" else len(rows))
    if name != "sentencepiece":
        assert ", ".join(map(" ".join, result.dtypes)) == TABLES["documents"]
