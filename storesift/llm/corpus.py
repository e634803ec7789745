"""Corpus table schemas, and helpers for joining results back to document rows.

A document is keyed by its `doc_id` and a hash of its text. Duplicate rows are therefore the same
document, while rows with the same id but different texts do not get each other's results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storesift.sources.tables import read_with_schema

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table. A small documents table is repartitioned across all cores."""
    schema = StructType.fromDDL(TABLES[name])
    return read_with_schema(
        spark, f"{data_dir}/{name}.parquet", schema, spread=name == "documents"
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`, with null text replaced by an empty string."""
    return docs_df.select(*_document_key_columns(), text_or_empty().alias("text"))


def pack_rows(docs_df: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY` and nest all columns in a `row` struct to avoid name collisions."""
    return docs_df.select(*_document_key_columns(), F.struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `pack_rows` and add `results`, replacing same-named columns."""
    original = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.select("row.*").columns
    }
    added = {name: column.alias(name) for name, column in results.items()}
    return packed_df.select(*(original | added).values())


def _document_key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return [doc_id, F.xxhash64(text_or_empty()).alias("text_hash")]
