"""Test whole-word license notice matching and SPDX expression evaluation."""

import pytest

from moundline.llm import license_expressions as terms
from moundline.llm import queries, queries_sql
from moundline.llm.license_scan import MALFORMED, scan_licenses
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, run_sql


def test_base_notice_positions_match_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, "documents", queries_sql.BASE_NOTICE_POSITIONS)
    assert_same_rows(
        queries.license_report(spark, small_dir).select(*expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    "expression, restriction, licenses",
    [
        ("MIT", terms.PERMISSIVE, "mit"),
        ("GPL-2.0+ OR MIT */ and more", terms.PERMISSIVE, "gpl-2.0+ mit"),
        ("MIT or CC0-1.0 AND GPL-3.0", terms.PERMISSIVE, "cc0-1.0 gpl-3.0 mit"),
        ("(MIT OR CC0-1.0) AND GPL-3.0.", terms.COPYLEFT, "cc0-1.0 gpl-3.0 mit"),
        (
            "MIT AND GPL-2.0-only WITH Classpath-exception-2.0",
            terms.WEAK_COPYLEFT,
            "gpl-2.0-only mit",
        ),
        ("CC-BY-NC-SA-4.0)", terms.NONCOMMERCIAL, "cc-by-nc-sa-4.0"),
        ("(" * 5000 + "LicenseRef-Own" + ")" * 5000, terms.UNKNOWN, "licenseref-own"),
    ],
    ids=["single", "choice", "precedence", "brackets", "exception", "family", "deep"],
)
def test_evaluates_spdx_expressions(expression, restriction, licenses):
    assert terms.evaluate(expression) == (restriction, set(licenses.split()))


@pytest.mark.parametrize("expression", ["", "MIT OR", "(MIT", "AND MIT", "()"])
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        terms.evaluate(expression)


def test_reports_notices_and_tags_with_word_offsets(spark):
    tag = "SPDX-License-Identifier:"
    cases = {
        "xcc by, cc byé, all rights unreserved": (0.0, []),
        "CC_BY cc\nby": (terms.ATTRIBUTION, [(0, ["cc-by"]), (2, ["cc-by"])]),
        "the Lesser General Public License": (
            terms.WEAK_COPYLEFT,
            [(1, ["lgpl"]), (2, ["gpl"])],
        ),
        f"é // {tag} GPL-3.0 OR MIT\nAND x {tag} (": (
            terms.UNKNOWN,
            [(1, ["gpl-3.0", "mit"]), (11, [MALFORMED])],
        ),
        "wörd " * 100_000
        + "All rights reserved": (terms.PROPRIETARY, [(100_000, ["reserved"])]),
    }
    scanned = values(
        scan_licenses(make_documents(spark, cases)), "score", "findings", by="doc_id"
    )
    actual = [
        (score, [(finding.word, finding.labels) for finding in findings])
        for score, findings in scanned
    ]
    assert actual == list(cases.values())


def test_edge_case_rows_have_no_findings(spark):
    scanned = scan_licenses(
        make_documents(spark, EDGE_CASE_TEXTS, [None, 1, 2, 3, 4, 5, 6, 6])
    )
    assert values(scanned, "n_words", "findings", by="doc_id") == [
        (count, []) for count in (0, 0, 0, 1, 5, 1, 3, 3)
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []
