"""Licence notices and expressions. The notices are made up for the tests."""

import re

import pytest

from tallytree.llm import queries
from tallytree.llm.licence_expressions import (
    MalformedExpression,
    LicenceCategory,
    evaluate,
    to_postfix,
)
from tallytree.llm.licences import scan_licences, terms_of
from tests.llm.corpora import CONFLICTING_COLUMNS, create_corpus_df


@pytest.mark.parametrize(
    ("expression", "postfix", "terms"),
    [
        ("mit */", "mit", LicenceCategory.PERMISSIVE),
        (
            "mit or gpl-2.0+ and sspl-1.0",
            "mit gpl-2.0+ sspl-1.0 and or",
            LicenceCategory.PERMISSIVE,
        ),
        (
            "(mit or gpl-2.0) and sspl-1.0",
            "mit gpl-2.0 or sspl-1.0 and",
            LicenceCategory.RESTRICTED,
        ),
        (
            "gpl with exception and mit",
            "gpl exception with mit and",
            LicenceCategory.WEAK_COPYLEFT,
        ),
        (
            "cc-by-nc-4.0) more prose or less",
            "cc-by-nc-4.0",
            LicenceCategory.RESTRICTED,
        ),
        ("licenseref-own.", "licenseref-own", LicenceCategory.UNKNOWN),
        pytest.param(
            "(" * 5000 + "cc0" + ")" * 5000,
            "cc0",
            LicenceCategory.PUBLIC_DOMAIN,
            id="deep",
        ),
    ],
)
def test_expressions_follow_operator_precedence(expression, postfix, terms):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(postfix.split(), terms_of).terms == terms


@pytest.mark.parametrize(
    "expression", ["", "mit or", "(mit", "and mit", "()", "a with (b or c)"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        evaluate(to_postfix(expression), terms_of)


def test_detects_notices_and_spdx_tags_at_any_position(spark):
    cases = [
        (None, [], None),
        ("", [], None),
        ("admit licenses, émit license", [], None),
        ("# GNU General\n# Public LICENSE", ["gpl"], "copyleft"),
        ("CC BY-NC 4.0", ["cc-by", "cc-by-nc"], "restricted"),
        ("All rights reserved.", ["all-rights-reserved"], "proprietary"),
        (
            "All rights reserved. MIT License",
            ["all-rights-reserved", "mit"],
            "permissive",
        ),
        (
            "é /* SPDX-License-Identifier: GPL-2.0 OR MIT */",
            ["gpl", "mit"],
            "permissive",
        ),
        ("SPDX-License-Identifier: (MIT OR\nApache License", ["apache"], "permissive"),
        ("word " * 300_000 + "mit license", ["mit"], "permissive"),
    ] * 2
    docs_df = create_corpus_df(
        spark, [(None, text, 0) for text, _, _ in cases], ", terms int"
    )
    actual = scan_licences(docs_df).collect()
    assert [(row.text, row.licences, row.terms) for row in actual] == cases
    assert actual[-1].notices[0].word == 300_000
    assert all((0 < row.confidence <= 1) == bool(row.licences) for row in actual)
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
    assert scan_licences(create_corpus_df(spark, [])).count() == 0


def test_licence_report_matches_brute_force_search(spark, medium_dir):
    texts = dict(
        queries.documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    phrases = [phrase.encode().split() for phrase in queries.BASE_PHRASES]
    report = queries.licence_report(spark, medium_dir).collect()
    for row in report:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].encode().lower()
        )
        positions = [
            i
            for phrase in phrases
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        position_bounds = min(positions, default=None), max(positions, default=None)
        assert row[1:5] == (len(words), len(positions), *position_bounds)
    assert len(report) == len(texts) and any(row.n_base for row in report)
