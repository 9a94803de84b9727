"""Tests for benchmark overlap detection, checked against a brute-force n-gram lookup."""

from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpus import (
    assert_rows,
    digest,
    create_documents_df,
    lower_ascii,
    edge_case_rows,
    random_words,
    to_ranges,
    stored,
    split_words,
)
from wardbook.llm import decontamination, queries, steps


def brute_force_overlaps(rows, items):
    def tokenize(text):
        return split_words(lower_ascii(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), to_ranges(hit_positions), sorted(
            matched_ids
        )


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_overlaps_match(spark, rows, items):
    overlaps_df = decontamination.find_overlaps(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows(overlaps_df, brute_force_overlaps(rows, items))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    items = stored(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            digest(",".join(matched_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, matched_ids in brute_force_overlaps(rows, items)
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_matches_all_full_ngrams_and_ignores_shorter_overlaps(spark):
    item = random_words(Random(10), 60)
    passages = [
        item[start : start + width] for start in range(55) for width in (9, 10, 11)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(f"Before; {', '.join(words)}!" for words in passages),
    ]
    assert_overlaps_match(spark, rows, [(7, " ".join(item)), (10, " ".join(item[20:]))])


def test_handles_short_repetitive_and_edge_case_items(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", 0)
    monkeypatch.setattr(steps, "MAX_BROADCAST_KEYS", 0)
    rng = Random(11)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (6, 7, 9, 10, 14, 30)]
    items += [
        (1, "Ecole"),
        (2, "c c"),
        (2, "c c"),
        (None, "b c a c"),
        (3, "a " * 40),
        (4, None),
    ]
    texts = [" ".join(rng.choices("aaAbbbc", k=rng.randint(0, 60))) for _ in range(100)]
    assert_overlaps_match(
        spark, [*edge_case_rows(), *enumerate(texts), (200, "a " * 500)], items
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "one")]), ([(1, "one")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_overlaps_match(spark, rows, items)


def test_drops_only_contaminated_rows(spark):
    rows = [(1, "a leaked answer"), (1, "clean"), (None, "Leaked, answer"), (2, None)]
    docs = create_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        docs, create_benchmark_df(spark, [(1, "leaked answer")])
    )
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, "clean"), (2, None)])
