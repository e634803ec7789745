"""Small corpora and helpers shared by the operator tests. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from importlib import resources

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# The operators' internal column names, plus unusual spellings. All are valid input column names.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "Words",
    "lines",
    "spans",
    "size",
    "first",
    "copy",
    "key",
    "a.b",
]


def make_documents(spark, rows, num_partitions=3, extra_columns=CONFLICTING_COLUMNS):
    """Build a DataFrame from (doc_id, text) rows, with each extra column set to its own name."""
    ids, texts = zip(*rows, strict=True) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(num_partitions)
    return df.select("*", *(F.lit(name).alias(name) for name in extra_columns))


def preserves_extra_columns(rows, columns=CONFLICTING_COLUMNS):
    return all(row[name] == name for row in rows for name in columns)


def to_multiset(rows, *columns):
    """Return the given columns of `rows` as a multiset for order-independent comparison."""
    return Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)


def random_text(seed, num_words, vocabulary=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls, blank and long texts, special characters, duplicate rows and IDs."""
    duplicate_row = (9010, random_text("repeated", 60))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "Größe ÉCOLE İ 日本語 😀 a\x00b ▁ \x1f\u0085 end.\r\n" * 4),
        (9005, "\n".join(random_text(f"long{line}", 400) for line in range(120))),
        (9006, "x" * 70_000),
        (None, random_text("no id", 70)),
        (None, random_text("no id", 70)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (9011, random_text("one id", 60)),
        (9011, random_text("two texts", 60)),
        (-(2**63), random_text("least id", 55)),
        (2**63 - 1, random_text("least id", 55)),
    ]


def spaced_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def bare_words(text):
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]


def run_reference_sql(query_name, data_dir, **tables):
    """Run one of the package's SQL files in DuckDB and return the rows as dictionaries."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    for table, rows in tables.items():
        connection.register(table, rows)
    result = connection.sql(
        (resources.files("storesift.llm") / f"{query_name}.sql").read_text()
    )
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value
