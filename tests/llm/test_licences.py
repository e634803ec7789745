"""Tests for licence notice detection, SPDX identifier tags and SPDX expression parsing."""

import pytest

from storesift.llm.licence_expressions import evaluate, to_postfix
from storesift.llm.licences import scan_licences
from storesift.llm.queries import licence_report
from tests.llm.support import (
    to_multiset,
    bare_words,
    run_reference_sql,
    make_documents,
    preserves_extra_columns,
    edge_case_rows,
)

# Synthetic notices, mapped to their expected licence labels and restriction score.
LICENCE_CASES = {
    "Released under the MIT\n  License.": (["mit"], 0.2),
    "ends in mit": ([], 0.0),
    "license starts this one; submit license, mit licenses, émit license": ([], 0.0),
    "All rights reserved.": (["proprietary"], 1.0),
    "All rights reserved. Apache License, Version 2.0": (
        ["apache", "proprietary"],
        0.2,
    ),
    "MIT license or the GNU General Public License": (["gpl", "mit"], 0.6),
    "the GNU Lesser General Public License": (["gpl", "lgpl"], 0.4),
    "see BSD-3-Clause and CC BY-NC 4.0": (["bsd", "cc-by-nc"], 0.8),
    "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */ int x;": (["gpl", "mit"], 0.2),
    "é SPDX-License-Identifier: ISC AND MPL-2.0\nOR CC0": (["isc", "mpl"], 0.4),
    "SPDX-License-Identifier: MIT OR": (["unknown"], 1.0),
    "SPDX-License-Identifier": (["unknown"], 1.0),
}


def test_operator_precedence():
    assert to_postfix("a OR b AND c WITH d OR e") == "a b c d with and or e or".split()
    assert to_postfix("((a OR b)) AND c+") == "a b or c+ and".split()


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("MIT OR GPL-3.0-or-later", 0.2),
        ("mit and gpl-2.0+", 0.6),
        ("GPL-2.0-only WITH Classpath-exception-2.0", 0.4),
        ("GPL-2.0 WITH Made-up-exception", 0.6),
        ("CC0-1.0 OR MIT AND GPL-3.0", 0.0),
        ("(CC0-1.0 OR MIT) AND GPL-3.0", 0.6),
        ("LicenseRef-own AND MIT", 1.0),
    ],
)
def test_evaluates_expression_restriction(expression, restriction):
    assert evaluate(expression).restriction == restriction


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "MIT OR",
        "OR MIT",
        "MIT ISC",
        "(MIT",
        "MIT)",
        "MIT) OR (ISC",
        "(a OR b) WITH c",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_scan_handles_notices_spdx_tags_and_edge_cases(spark):
    long_document = (500, "word " * 300_000 + "mit license mit license")
    rows = [*enumerate(LICENCE_CASES), long_document, *edge_case_rows()]

    result = scan_licences(
        make_documents(spark, rows, 1).sortWithinPartitions("doc_id")
    ).collect()

    assert len(result) == len(rows) and preserves_extra_columns(result)
    for row in result:
        words = bare_words(row["text"])
        assert row["n_words"] == len(words)
        assert all(
            " ".join(words[finding.word : finding.end_word]) == finding.phrase
            for finding in row["findings"]
        )
        if row["doc_id"] == 500:
            assert [finding.word for finding in row["findings"]] == [300_000, 300_002]
        else:
            assert (row["licences"], row["restriction"]) == LICENCE_CASES.get(
                row["text"], ([], 0.0)
            )


def test_empty_input(spark):
    assert scan_licences(make_documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("common_notices", sample_dir("sf0.01"))
    result = licence_report(spark, sample_dir("sf0.01")).collect()

    assert to_multiset(result, *expected[0]) == to_multiset(expected, *expected[0])
    assert any(row["n_base"] for row in result)
