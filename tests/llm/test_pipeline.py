"""Tests that validate each corpus pipeline stage's output against its own input."""

import re

import pytest

import corpus_pipeline
from tests.llm.corpus import assert_rows, create_documents_df, edge_case_rows, stored
from tests.llm.test_decontamination import brute_force_overlaps
from tests.llm.test_mixing import assert_near_targets
from tests.llm.test_near_duplicates import brute_force_duplicates
from wardbook.common.scratch import materialize
from wardbook.llm import queries


def run_stages(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_transforms_its_input(spark, sample_dir):
    *stage_dfs, mix_df = run_stages(
        spark, queries.read_documents(spark, sample_dir), sample_dir
    )
    texts = (dict(docs.select("doc_id", "text").collect()) for docs in stage_dfs)
    raw, non_toxic, deduplicated, decontaminated, pseudonymised = texts

    labels = stored(sample_dir, "labels", "doc_id", "toxic")
    assert sum(
        (doc_id in non_toxic) == bool(toxic) for doc_id, toxic in labels
    ) < 0.02 * len(labels)
    assert non_toxic.items() < raw.items()

    groups = brute_force_duplicates(list(non_toxic.items()), 5)
    assert (
        deduplicated
        == {
            doc_id: non_toxic[doc_id]
            for doc_id, *_, is_canonical in groups
            if is_canonical
        }
        != non_toxic
    )

    overlaps = brute_force_overlaps(
        deduplicated.items(), stored(sample_dir, "benchmark", "item_id", "text")
    )
    assert (
        decontaminated
        == {
            doc_id: deduplicated[doc_id]
            for doc_id, _, n_hit, *_ in overlaps
            if not n_hit
        }
        != deduplicated
    )

    emails = [
        set(re.findall(r"\S+@\S+", " ".join(d.values())))
        for d in (decontaminated, pseudonymised)
    ]
    assert (
        pseudonymised.keys() == decontaminated.keys()
        and emails[0]
        and emails[0].isdisjoint(emails[1])
    )

    rows = mix_df.collect()
    assert all(row.text == pseudonymised[row.doc_id] and row.epoch <= 3 for row in rows)
    n_words = sum(len(text.split()) for text in pseudonymised.values())
    assert sum(row.size for row in rows) == pytest.approx(n_words, rel=0.02)
    assert_rows(corpus_pipeline.run(spark, sample_dir), map(tuple, rows))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, sample_dir, rows):
    # Negate the ids to avoid collisions with those in the sample labels table.
    rows = [(doc_id and -doc_id, text) for doc_id, text in rows]
    docs = create_documents_df(spark, rows).selectExpr("*", "string(NULL) AS source")
    mix_df = run_stages(spark, docs, sample_dir)[-1]
    assert_rows(mix_df.select("doc_id", "text"), set(rows))
    assert_near_targets(mix_df.collect())
