"""Test toxicity classification on held-out data. The abusive sentences are synthetic test data."""

import os
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_rows,
    create_documents_df,
    edge_case_rows,
    random_words,
    stored,
)
from wardbook.common.frames import create_small_df
from wardbook.llm import label_model, queries, toxicity
from wardbook.schema import INTEGER, LONG, struct


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_precision_and_recall(spark, sample_dir):
    larger_sample_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    labels = dict(stored(larger_sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert len(rows) == len(stored(larger_sample_dir, "documents", "doc_id"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    y_true, y_pred = np.array(eval_pairs, bool).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.95


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ is_held_out(doc_id)}
        for doc_id, toxic in stored(sample_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    expected = map(tuple, queries.toxicity_scores(spark, sample_dir).collect())
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)


def test_model_without_labels_drops_toxic_rows_and_retains_edge_cases(spark):
    rng = Random(16)
    clean_rows = [
        *edge_case_rows(),
        *((n, " ".join(random_words(rng, 40))) for n in range(100)),
    ]
    toxic_texts = [
        "You are a stupid IDIOT!",
        "Shut up, you pathetic loser.",
        "«Connard», crétin!",
    ]
    docs = create_documents_df(spark, [*clean_rows, *enumerate(toxic_texts * 3, 200)])
    model = toxicity.fit(docs)
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert [name for name, *_ in model.describe()] == list(toxicity.VOTERS)


def test_learns_new_toxic_vocabulary_despite_duplicate_and_invalid_labels(spark):
    rng = Random(17)

    def generate_text(toxic):
        return " ".join(
            [
                *random_words(rng, 50),
                *(f"zork{word}" for word in random_words(rng, 3 * toxic)),
            ]
        )

    docs = create_documents_df(
        spark, [(n, generate_text(n % 5 == 0)) for n in range(500)]
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = toxicity.fit(
        docs, create_small_df(spark, labels, struct(doc_id=LONG, toxic=INTEGER))
    )
    filtered_df = toxicity.drop_toxic(docs, model).select("doc_id")
    assert_rows(filtered_df, [(n,) for n in range(500) if n % 5])


def test_empty_corpus_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert toxicity.drop_toxic(docs, toxicity.fit(docs)).isEmpty()


def test_label_model_accounts_for_correlated_voters():
    rng = np.random.default_rng(0)
    rates = np.array([[0.05, 0.02, 0.1, 0.03], [0.8, 0.6, 0.7, 0.5]])
    y_true = (rng.random(40_000) < 0.2).astype(int)
    votes = (rng.random((len(y_true), 4)) < rates[y_true]).astype(int)
    patterns, counts = np.unique(votes[:, [0, 1, 2, 3, 2]], axis=0, return_counts=True)
    model = label_model.fit(patterns, counts, np.full(len(counts), label_model.UNKNOWN))
    assert model.share == pytest.approx(0.2, abs=0.03)
    assert model.flag_rates[:, :4] == pytest.approx(rates, abs=0.06)
    assert model.correlations[2, 4] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    # Treating the duplicate votes as independent would push the toxicity posterior above 0.5.
    assert model.posterior(np.array([[0, 0, 1, 0, 1]]))[0] < 0.2
