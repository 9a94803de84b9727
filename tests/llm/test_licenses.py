"""Tests for detecting licenses embedded in synthetic text and distinguishing near matches."""

import textwrap
from random import Random

import pytest

from tests.llm.corpus import (
    assert_rows,
    create_documents_df,
    edge_case_rows,
    random_words,
    stored,
)
from wardbook.llm import licenses, queries
from wardbook.llm.license_texts import TEMPLATES

MIT = TEMPLATES[0].text


def scan_verdicts(text):
    return [
        (finding.license, finding.verdict) for finding in licenses.Scanner().scan(text)
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_each_template_in_rewrapped_comment(template):
    filler = " ".join(random_words(Random(14), 150))
    comment = textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
    assert scan_verdicts(f"{filler}\n/*\n{comment}\n */\n{filler}") == [
        (template.license, "exact")
    ]


def test_detects_all_concatenated_templates():
    shuffled = Random(15).sample(TEMPLATES, len(TEMPLATES))
    text = "\n\n".join(template.text for template in shuffled)
    assert scan_verdicts(text) == [(template.license, "exact") for template in shuffled]


def test_matching_template_has_highest_savings_score():
    savings = licenses.Scanner().savings(MIT.lower().replace(",", "").split())
    assert savings[0] > 2 * max(savings[1:])


def test_reports_added_and_missing_words():
    text = "Intro. " + MIT.replace("any person", "anybody").replace("merge, ", "")
    (finding,) = licenses.Scanner().scan(text)
    assert (finding.verdict, finding.added) == ("reworded", ["anybody"])
    assert finding.missing == ["any person", "merge"]
    assert text[finding.start : finding.end] == text[8:-2]


def test_does_not_confirm_license_when_key_terms_differ():
    assert scan_verdicts(MIT.replace("is hereby", "is not hereby")) == [
        ("MIT", "altered")
    ]
    assert scan_verdicts("Licensed under the Apache License, Version 1.1.") == []
    assert (
        scan_verdicts("She lost her driving licence at MIT, without permission.") == []
    )


def test_detects_licenses_in_sample_corpus(spark, sample_dir):
    notices = {
        "All rights reserved": "All-Rights-Reserved",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the GNU General Public License, version 3": "GPL-3.0",
        "under the MIT License": "MIT",
    }
    expected = [
        (doc_id, ",".join(name for notice, name in notices.items() if notice in text))
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        queries.license_scan(spark, sample_dir).select("doc_id", "licenses"), expected
    )


def test_handles_edge_cases_and_reports_most_restrictive_family(spark):
    dual_license_text = (
        f"{edge_case_rows()[-1][1]} SPDX-License-Identifier: GPL-3.0 {MIT}"
    )
    docs = create_documents_df(
        spark,
        [
            *edge_case_rows(),
            (1, dual_license_text),
            (2, MIT.replace("without", "with")),
        ],
    )
    expected = [(doc_id, [], None) for doc_id, _ in [*edge_case_rows(), (2, "")]]
    report_df = licenses.scan(docs).drop("findings")
    assert_rows(report_df, [*expected, (1, ["GPL-3.0", "MIT"], "copyleft")])


def test_empty_corpus_returns_no_rows(spark):
    assert licenses.scan(create_documents_df(spark, [])).collect() == []
