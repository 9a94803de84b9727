"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_rows,
    create_documents_df,
    lower_ascii,
    edge_case_rows,
    random_words,
    stored,
    split_words,
)
from wardbook.llm import near_duplicates, queries, steps
from wardbook.llm.minhash import SimilarityConfig


def brute_force_duplicates(rows, width):
    def build_shingles(text):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        return {" ".join(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged_group := groups[i] | groups[j]):
                groups[member] = merged_group
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        canonical_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), random_words(rng, n_edits)
    ):
        words[index] = word
    return words


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        queries.near_copy_groups(spark, sample_dir), brute_force_duplicates(rows, 4)
    )


def test_handles_edge_cases_and_similarity_threshold_boundary(spark):
    at_threshold = random_words(Random(5), 104)
    below_threshold = random_words(Random(6), 104)
    texts = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        ["Two", "words"],
        ["two\n", "WORDS"],
        ["two"],
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(map(" ".join, texts)),
        (None, "TWO"),
        (20, "é"),
        (21, "É"),
    ]
    assert_rows(
        near_duplicates.group_near_duplicates(create_documents_df(spark, rows)),
        brute_force_duplicates(rows, 5),
    )


def test_finds_all_duplicates_in_oversized_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 6)
    monkeypatch.setattr(steps, "MAX_BROADCAST_KEYS", 0)
    rng = Random(7)
    base = random_words(rng, 150)
    close_variants = [apply_random_edits(rng, base, 1) for _ in range(25)]
    borderline_variants = [
        apply_random_edits(rng, base, rng.randint(3, 5)) for _ in range(25)
    ]
    chain = [base]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    rows = list(
        enumerate(
            map(" ".join, rng.sample(close_variants + borderline_variants + chain, 66))
        )
    )
    expected = list(brute_force_duplicates(rows, 5))
    assert 3 < sum(is_canonical for *_, is_canonical in expected) < 25
    assert_rows(
        near_duplicates.group_near_duplicates(create_documents_df(spark, rows)),
        expected,
    )


def test_prunes_documents_that_share_only_boilerplate(spark):
    rng = Random(18)
    boilerplate = random_words(rng, 84)
    rows = [
        (n_unique, " ".join(boilerplate + random_words(rng, n_unique)))
        for n_unique in (0, 20, 21, 60)
    ]
    nodes_df = create_documents_df(spark, rows).selectExpr("doc_id AS node", "text")
    assert_rows(
        near_duplicates._find_unlinkable_nodes(nodes_df, SimilarityConfig()).select(
            "node"
        ),
        [(21,), (60,)],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    words = random_words(Random(8), 100)
    text = " ".join(words)
    variant = " ".join(words[1:])
    docs = create_documents_df(
        spark, [(3, text), (2, variant), (2, variant), (2, text), (4, None), (5, "")]
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "extra") for doc_id in (2, 4, 5)],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicates.group_near_duplicates(
        create_documents_df(spark, [])
    ).isEmpty()


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 500), (34, 0)])
def test_sequential_test_keeps_similar_and_prunes_dissimilar_pairs(
    shared_words, survivors
):
    rng, config = Random(9), SimilarityConfig()
    originals = [random_words(rng, 104) for _ in range(500)]
    texts = [
        " ".join(part) for words in originals for part in (words, words[:shared_words])
    ]
    signatures = config.sketch(pa.array(texts)).field("signature").to_pylist()
    pairs = np.arange(len(texts)).reshape(-1, 2)
    assert (
        len(config.survivors(np.array(list(map(list, signatures))), pairs)) == survivors
    )


def test_lower_miss_probability_uses_more_bands_and_prunes_later():
    high_recall = SimilarityConfig(miss_probability=1e-9)
    low_recall = SimilarityConfig(miss_probability=1e-2)
    assert high_recall.bands > low_recall.bands
    assert (
        high_recall.least_matches[0]
        < low_recall.least_matches[0]
        < 0.8 * low_recall.batch_hashes
    )
