"""Test byte-level substring deduplication against a brute-force sliding window count."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_rows,
    digest,
    create_documents_df,
    edge_case_rows,
    random_words,
    to_ranges,
    stored,
)
from wardbook.llm import burrows_wheeler, queries, repeats

STRINGS = st.lists(
    st.text("ab\x00", max_size=30).map(str.encode), min_size=1, max_size=5
)


def brute_force_repeats(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[i : i + window])
        for _, data in encoded_docs
        for i in range(len(data) - window + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = True
        spans = to_ranges(np.flatnonzero(duplicate_mask).tolist())
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), int(duplicate_mask.sum()), spans, deduplicated


def transformed(strings):
    data = np.frombuffer(b"".join(strings), np.uint8)
    return burrows_wheeler.transform(data, np.array(list(map(len, strings))))


@settings(deadline=None, database=None)
@given(STRINGS)
def test_bwt_returns_symbol_preceding_each_sorted_suffix(strings):
    suffixes = sorted(
        (data[offset:], index, data[offset - 1] + 1 if offset else burrows_wheeler.END)
        for index, data in enumerate(strings)
        for offset in range(len(data) + 1)
    )
    assert transformed(strings).tolist() == [
        prev_symbol for _, _, prev_symbol in suffixes
    ]


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 13))
def test_merged_bwt_sorts_suffixes_and_finds_common_prefixes(shards, depth):
    merged = burrows_wheeler.MergedBwt(list(map(transformed, shards)), depth)
    strings = sum(shards, [])
    locations = list(zip(*merged.locate()))
    assert len(set(locations)) == sum(len(data) + 1 for data in strings)
    prefixes = [
        strings[i][len(strings[i]) - suffix_len :][:depth]
        for i, suffix_len in locations
    ]
    assert prefixes == sorted(prefixes)
    for previous, current, common_len in zip(prefixes, prefixes[1:], merged.common[1:]):
        assert (
            previous[:common_len] == current[:common_len]
            and len(previous) >= common_len
        )
        assert (common_len == depth) == (previous == current and len(previous) == depth)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    reference = brute_force_repeats(
        stored(sample_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (*fields, len(spans), digest(deduplicated))
        for *fields, spans, deduplicated in reference
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_edge_cases_and_window_boundaries(spark):
    passage = "".join(Random(3).choices("abcdefgh", k=700))
    rows = [
        *edge_case_rows(),
        (1, f"<{passage[:199]}>"),
        (2, f"({passage[:199]})"),
        (3, f"é{passage[200:399]}>"),
        (4, f"©{passage[200:399]})"),
        (5, passage[400:550]),
        (6, passage[550:]),
        (7, passage[400:]),
        (8, "x" * 200),
        (9, "y" * 201),
        (10, "ha " * 5_000),
    ]
    result_df = repeats.remove_repeated_substrings(create_documents_df(spark, rows))
    assert_rows(result_df.drop("text"), brute_force_repeats(rows, 200))
    assert result_df.filter("doc_id = 3").first().text == "\N{REPLACEMENT CHARACTER}>"


def test_splitting_skewed_anchors_preserves_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_ANCHOR_BYTES", 150)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2_000)
    rng = Random(4)
    shared = " ".join(random_words(rng, 12))
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *random_words(rng, 5),
                    shared[: rng.randint(8, 40)],
                    *random_words(rng, 5),
                ]
            ),
        )
        for doc_id in range(150)
    ]
    rows += [(doc_id, "".join(rng.choices("aab", k=80))) for doc_id in range(200, 240)]
    result_df = repeats.remove_repeated_substrings(
        create_documents_df(spark, rows), window=21
    )
    assert_rows(result_df.drop("text"), brute_force_repeats(rows, 21))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_or_null_only_corpus(spark, rows):
    assert_rows(
        repeats.remove_repeated_substrings(create_documents_df(spark, rows)).drop(
            "text"
        ),
        brute_force_repeats(rows, 200),
    )
