"""Table-driven extraction rules that let users add fields without code changes."""

import json
import logging
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from storesift.crawl.captures import body_for_kind, filter_successful_captures
from storesift.functions import markup

logger = logging.getLogger(__name__)

_LABELS_TYPE = "array<struct<rule_id: bigint, field_name: string>>"
_PROBLEM_SCHEMA = pa.schema({"rule_id": pa.int64(), "problem": pa.string()})
_EXTRACTORS = {"text": markup.text, "texts": markup.texts, "html": markup.html}


@dataclass(frozen=True)
class ExtractionRule:
    """A validated rule that extracts `field` from every page of the given `kind`."""

    rule_id: int
    kind: str
    field_name: str
    field: markup.Field


def load_rules(rules_df: DataFrame) -> tuple[list[ExtractionRule], DataFrame]:
    """Split a `field_rules` table into valid rules and invalid rows with a `problem` column.

    Rules are hand-written configuration, so all of them are loaded on the driver to build the job.
    """
    rules, errors = [], []
    for row in rules_df.orderBy("rule_id").toLocalIterator():
        try:
            rules.append(
                ExtractionRule(
                    row["rule_id"], row["kind"], row["field_name"], _build_field(row)
                )
            )
        except ValueError as error:
            logger.warning("rule %s is skipped: %s", row["rule_id"], error)
            errors.append({"rule_id": row["rule_id"], "problem": str(error)})
    # Use an Arrow table because plain rows would start a second pool of Python workers.
    errors_df = rules_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(errors, _PROBLEM_SCHEMA)
    )
    return rules, rules_df.join(errors_df, "rule_id")


def apply_rules(captures: DataFrame, rules: list[ExtractionRule]) -> DataFrame:
    """Apply each rule to the successful captures of its page kind in a single scan.

    Return one row per capture and rule, with the extracted values in `found`. The size of the
    query plan does not depend on the number of rules.
    """
    rules_by_kind = defaultdict(list)
    for rule in rules:
        rules_by_kind[rule.kind].append(rule)
    extracted = F.lit(None).cast("array<array<string>>")
    labels = F.lit(None).cast(_LABELS_TYPE)
    for kind, kind_rules in rules_by_kind.items():
        fields = markup.findings([rule.field for rule in kind_rules])
        extracted = F.coalesce(markup.read(body_for_kind(kind), fields), extracted)
        labels = F.when(
            F.col("kind") == kind, _build_rule_labels(kind_rules)
        ).otherwise(labels)
    return (
        filter_successful_captures(captures, *rules_by_kind)
        .select("capture_id", "kind", extracted.alias("found"))
        .dropDuplicates(["capture_id"])
        .select(
            "capture_id", F.inline(F.arrays_zip(labels, "found")).alias("rule", "found")
        )
        .select("capture_id", "rule.*", "found")
    )


def _build_field(row: Row) -> markup.Field:
    selectors = [css for css in (row["scope_css"], row["css"]) if css is not None]
    if not all(css.strip() for css in selectors):
        raise ValueError("blank selector")
    css = " ".join(selectors)
    if row["take"] in _EXTRACTORS:
        return _EXTRACTORS[row["take"]](css)
    if row["take"] != "attr":
        raise ValueError(f"unknown take: {row['take']!r}")
    if not row["attr_name"]:
        raise ValueError("attr_name is not set")
    return markup.attribute(css, row["attr_name"])


def _build_rule_labels(rules: list[ExtractionRule]) -> Column:
    labels = [
        {"rule_id": rule.rule_id, "field_name": rule.field_name} for rule in rules
    ]
    return F.from_json(F.lit(json.dumps(labels)), _LABELS_TYPE)
