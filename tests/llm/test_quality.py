"""Test quality metrics against a Python reference and the model against unseen labels."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_rows,
    create_documents_df,
    edge_case_rows,
    stored,
    split_words,
)
from wardbook.common.frames import create_small_df
from wardbook.llm import quality, queries
from wardbook.schema import INTEGER, struct

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    duplicates = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        duplicates,
        repeated,
        failed,
    )


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    rows = stored(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        quality_df.select(BASE_COLUMNS), [expected_metrics(*row) for row in rows]
    )

    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    labeled_rows = [row for row in quality_df.collect() if row.doc_id in labels]
    assert not any(row.kept for row in labeled_rows if row.base_failed)
    for label in (0, 1):
        kept_flags = [
            row.kept
            for row in labeled_rows
            if labels[row.doc_id] == label and not row.base_failed
        ]
        assert np.mean(kept_flags) == pytest.approx(label, abs=0.03)


def test_metrics_for_edge_cases_and_repetitive_text(spark):
    rng = Random(12)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "# "], k=n))
        for n in range(0, 400, 9)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        (100, "x " * 8),
        (101, "x " * 9),
        (102, "x\r\nx\nx"),
    ]
    quality_df = quality.assess_quality(create_documents_df(spark, rows))
    assert_rows(
        quality_df.select(BASE_COLUMNS), [expected_metrics(*row) for row in rows]
    )
    assert quality_df.filter(
        "quality BETWEEN 0 AND 1 AND kept IS NOT NULL"
    ).count() == len(rows)


def test_empty_corpus_returns_no_rows(spark):
    assert quality.assess_quality(create_documents_df(spark, [])).isEmpty()


def test_fit_recovers_accuracies_and_downweights_weak_rule(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    y_true = np.where(rng.random((8_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((8_000, 5)) < accuracies, y_true, -y_true)
    votes[rng.random(votes.shape) < 0.2] = 0
    rules = [
        quality.LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcde"
    ]
    schema = struct(**dict.fromkeys("abcde", INTEGER))
    model = quality.fit(create_small_df(spark, votes.tolist(), schema), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)

    conflicts_df = create_small_df(spark, [(1, 0, 0, 0, -1), (-1, 0, 0, 0, 1)], schema)
    assert [
        prob > 0.5 for (prob,) in conflicts_df.select(model.probability()).collect()
    ] == [1, 0]


def test_retains_high_quality_corpus(spark, sample_dir):
    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in stored(sample_dir, "documents", "doc_id", "text")
        if labels.get(row[0])
    ]
    assert (
        quality.assess_quality(create_documents_df(spark, rows))
        .filter("NOT (kept OR base_failed)")
        .count()
        <= 3
    )
