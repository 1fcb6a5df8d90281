"""Tests for licence patterns, the keyword prefilter, and suppression of overlapping detections."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableferry.llm import queries
from tableferry.llm.license_rules import RULES, Priority, Rule
from tableferry.llm.license_scan import (
    BASE_PHRASES,
    Detection,
    LicenseScanner,
    scan_licenses,
    suppress_overlaps,
)
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, make_prose
from tests.support import collect_row_counts, make_row_counts

SCANNER = LicenseScanner()


def brute_force_base_scan(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    label_by_offset = {
        start: label
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    offset_bounds = min(label_by_offset, default=None), max(
        label_by_offset, default=None
    )
    return (
        len(words),
        len(label_by_offset),
        *offset_bounds,
        ",".join(sorted(set(label_by_offset.values()))),
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3"],
        ),
        ("GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License v3 or later", ["agpl-3-or-later"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2-or-later"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("Creative Commons Namensnennung - Nicht kommerziell", ["cc-by-nc"]),
        ("Either BSD-3-Clause or MPL 2.0.", ["bsd-3-clause", "mpl-2"]),
        (
            "Copyright (c) 2020. All rights reserved.",
            ["copyright-notice", "all-rights-reserved"],
        ),
        ("Licensed under our own terms.", ["other-license"]),
        ("This is not licensed under the GNU General Public License.", []),
        ("Sie kommt mit Apache 2 zum MIT, general public welcome.", []),
    ],
)
def test_statement_gets_only_most_specific_label(text, labels):
    findings = SCANNER.scan(text.encode())[2]

    assert list(dict.fromkeys(finding.label for finding in findings)) == labels


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    for rule in RULES:

        @settings(max_examples=12, deadline=None, suppress_health_check=[*HealthCheck])
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_has_keyword(example):
            assert set(example.split(" ")) & set(rule.keywords.split()), rule

        assert_has_keyword()


@given(
    st.lists(
        st.tuples(st.sampled_from(Priority), st.integers(0, 12), st.integers(1, 6))
    )
)
def test_overlap_suppression_matches_brute_force(spans):
    detections = [
        Detection(Rule(priority, str(i), "", ""), start, start + length)
        for i, (priority, start, length) in enumerate(spans)
    ]

    def suppresses(detection: Detection, other: Detection) -> bool:
        if detection.rule.priority > other.rule.priority:
            return detection.start < other.end and other.start < detection.end
        return detection.start <= other.start and other.end <= detection.end

    expected = []
    for candidate in sorted(
        detections, key=lambda d: (-d.rule.priority, d.start - d.end)
    ):
        if not any(suppresses(accepted, candidate) for accepted in expected):
            expected.append(candidate)

    assert set(suppress_overlaps(detections)) == set(expected)


def test_report_matches_brute_force_base_scan_and_includes_base_labels(
    spark, tmp_path, corpus_column
):
    extra_texts = [
        "CC_BY_NC cc-by-nc-sa\ncc by ncx",
        "not released under the MIT license",
    ]
    extra_texts += [
        "cc\xa0by nc",
        f"{make_prose(1, 30_000)} Apache License, Version 2.0",
    ]
    rows = [
        *corpus_column("documents", "text").items(),
        *EDGE_CASE_DOCUMENTS,
        *enumerate(extra_texts),
    ]
    docs_df = make_documents_df(spark, rows, "n_words", "phrases", "score")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    report = queries.license_report(spark, str(tmp_path)).collect()

    expected = ((doc_id, *brute_force_base_scan(text)) for doc_id, text in rows)
    assert make_row_counts(*(row[:6] for row in report)) == make_row_counts(*expected)
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert {"gpl-3", "all-rights-reserved", "cc-by-nc,cc-by-nc-sa"} <= {
        r.labels for r in report
    }


def test_custom_rules_return_word_spans_and_empty_input_produces_no_rows(spark):
    rules = [Rule(Priority.NAME, "house", "house", "house terms v[0-9]")]

    scanned_df = scan_licenses(
        make_documents_df(spark, [(1, "Sée: HOUSE terms, v2!")]), rules, {}
    )

    assert collect_row_counts(
        scanned_df.selectExpr("inline(licenses)")
    ) == make_row_counts(("house", 1, 4, 0.9))
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
