"""Tests for source mixing, covering hand-computed targets and sampling properties."""

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    assert_rows,
    create_documents_df,
    edge_case_rows,
    stored,
    split_words,
)
from wardbook.common.frames import create_small_df
from wardbook.llm import mixing, queries
from wardbook.schema import DOUBLE, LONG, TEXT, struct

SIZED_DOC_SCHEMA = struct(doc_id=LONG, source=TEXT, size=LONG, quality=DOUBLE)


def create_weights_df(spark, weights):
    return create_small_df(spark, weights.items(), struct(source=TEXT, weight=DOUBLE))


def assert_near_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        target, total = source_rows[0].target, sum(row.size for row in source_rows)
        assert source_rows[0].source_size == total and target <= 3 * total
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        assert {row.copies - target // (total or 1) for row in source_rows} <= {0, 1}


def test_sample_corpus_mix_matches_source_weights(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    texts = stored(sample_dir, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in rows} == {
        n: len(split_words(text)) for n, text in texts
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    targets = [
        target for _, target in sorted({(row.source, row.target) for row in rows})
    ]
    assert sum(targets) == pytest.approx(sum(row.size for row in rows))
    assert [target / targets[2] for target in targets[:4]] == pytest.approx(
        [5, 2, 1, 5]
    )
    assert_near_targets(rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # With a 1,000-word budget, "B" is capped at 30. "a" would then get 647 but is capped at 630,
    # which leaves 340 for the null source.
    counts = {"B": 1, "a": 21, None: 78}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = create_small_df(
        spark,
        [(n, source, 10, 1.0) for n, source in enumerate(sources)],
        SIZED_DOC_SCHEMA,
    )
    allocated_df = mixing.allocate_copies(
        docs, mixing.assign_round_robin_weights(docs, (5, 2, 1))
    )
    rows = allocated_df.collect()
    assert {row.source: row.target for row in rows} == {"B": 30, "a": 630, None: 340}
    assert_near_targets(rows)
    assert_rows(
        mixing.repeat(allocated_df).groupBy("epoch").count(),
        [(1, 56), (2, 22), (3, 22)],
    )


def test_sampling_prefers_high_quality_regardless_of_partitioning(spark, as_if_large):
    docs = create_small_df(
        spark,
        [(n, "hot", 1, 1.0 + 3 * (n % 2)) for n in range(20_000)],
        SIZED_DOC_SCHEMA,
    )
    mix_df, repartitioned_mix_df = (
        mixing.allocate_copies(
            df, create_weights_df(spark, {"hot": 1}), budget=1_000
        ).filter("copies > 0")
        for df in (docs, docs.repartition(7))
    )
    assert_rows(mix_df, map(tuple, repartitioned_mix_df.collect()))
    assert mix_df.count() == 1_000
    assert mix_df.filter("quality = 4").count() == pytest.approx(795, abs=40)


def test_handles_nulls_and_unweighted_sources(spark):
    rows = [
        (None, "a", 5, 1.0),
        (1, "a", 5, None),
        (2, "a", None, float("nan")),
        (3, "b", 5, 1.0),
    ]
    docs = create_small_df(spark, [*rows, (4, "c", 0, 1.0)], SIZED_DOC_SCHEMA)
    mix_df = mixing.allocate_copies(
        docs, create_weights_df(spark, {"a": 1, "c": 1, "absent": 9}), budget=5
    )
    assert_rows(
        mix_df.filter("copies * size > 0").select("doc_id", "target"), [(None, 5.0)]
    )


def test_preserves_input_columns_for_edge_case_rows(spark):
    docs = create_documents_df(spark, edge_case_rows()).selectExpr(
        "*", "'s' source", "0 target", "0 cutoff"
    )
    sized_df = mixing.with_size_and_quality(docs)
    mix_df = mixing.allocate_copies(sized_df, create_weights_df(spark, {"s": 1}))
    expected = [
        (doc_id, len(split_words(text)), 1, "extra", 0)
        for doc_id, text in edge_case_rows()
    ]
    assert_rows(mix_df.select("doc_id", "size", "copies", "key", "cutoff"), expected)


def test_empty_corpus_returns_no_rows(spark):
    docs = create_small_df(spark, [], SIZED_DOC_SCHEMA)
    assert mixing.allocate_copies(
        docs, mixing.assign_round_robin_weights(docs, (1,))
    ).isEmpty()
