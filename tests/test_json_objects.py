"""Tests comparing strict JSON parsing with Python's parser. The corrupted inputs are synthetic."""

import json
import random

import pyarrow as pa
from pyspark.sql import functions as F

from storesift.functions import json_objects
from tests.support.crawl_by_hand import parse_json_object
from tests.support.tables import assert_rows

VALUES = [
    "",
    'é"\\\n',
    "7",
    7,
    -(2**63),
    2**63,
    1.0,
    True,
    None,
    [],
    ["a"],
    ["a", None],
    {"k": 1},
]
VALUES += ['":{', "s", ["]", ':[["'], [["a"]], [7], 1e300]
CORRUPTION_TOKENS = [*"{}[],:\"'\\ \n\t0-.", "", "", "", "{}", "null", "/**/"]


def generate_json_object(rng, depth=0):
    """Generate a random JSON object whose keys can repeat within and across nesting levels."""

    def generate_value():
        if depth < 3 and rng.random() < 0.25:
            return rng.choice(["%s", " %s", "[%s]"]) % generate_json_object(
                rng, depth + 1
            )
        return json.dumps(rng.choice(VALUES), ensure_ascii=rng.random() < 0.5)

    keys = rng.choices(["k", "k", "K", "x", r"\u006b", "sk"], k=rng.randrange(1, 4))
    return "{" + ", ".join(f'"{key}": {generate_value()}' for key in keys) + "}"


def generate_corrupted_objects(count):
    rng = random.Random(1)
    for _ in range(count):
        text = generate_json_object(rng)
        offset = rng.randrange(len(text) + 1)
        yield text[:offset] + rng.choice(CORRUPTION_TOKENS) + text[
            offset + rng.randrange(2) :
        ]


def read_by_hand(text):
    value = (parse_json_object(text) or {}).get("k")
    is_integer = type(value) is int and -(2**63) <= value < 2**63
    is_string_array = type(value) is list and all(type(item) is str for item in value)
    typed_values = [
        value if matches else None
        for matches in (type(value) is str, is_integer, is_string_array)
    ]
    return text, parse_json_object(text) is not None, *typed_values


def test_corrupted_objects_match_reference_parser(spark):
    texts = sorted(set(generate_corrupted_objects(20_000)))
    df = spark.createDataFrame(pa.table({"text": texts})).repartition(4)
    parsed_df = df.withColumn("parsed", json_objects.parse_object("text", ["k"]))
    converters = (
        json_objects.as_string,
        json_objects.as_integer,
        json_objects.as_strings,
    )

    result_df = parsed_df.select(
        "text",
        F.isnotnull("parsed"),
        *(convert(F.col("parsed.k")) for convert in converters),
    )

    assert_rows(result_df, map(read_by_hand, texts))


def test_long_string_is_not_truncated(spark):
    df = spark.range(1).select(
        F.repeat(F.col("id").cast("string"), 21_000_000).alias("long")
    )
    parsed = json_objects.parse_object(F.format_string('{"k": "%s"}', "long"), ["k"])
    assert_rows(
        df.select(F.length(json_objects.as_string(parsed["k"]))), [(21_000_000,)]
    )


def test_deeply_nested_and_long_values_do_not_affect_other_fields(spark):
    values = [
        "[" * 20_000 + "]" * 20_000,
        '{"k":' * 1200 + "9" + "}" * 1200,
        "9" * 1200,
    ]
    texts = [
        (f'{{"{key}": {v}, "k": 7, "{key}": {v}}}',) for v in values for key in "jx"
    ]
    df = spark.createDataFrame(texts, ["text"])
    parsed_df = df.withColumn("parsed", json_objects.parse_object("text", ["j", "k"]))

    result_df = parsed_df.select(
        *(json_objects.as_integer(F.col("parsed")[name]) for name in "jk")
    )

    assert_rows(result_df, [(None, 7)] * 6)
