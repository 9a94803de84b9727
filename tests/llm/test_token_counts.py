"""Test prefix token counts against encoding each prefix with the tokenizers library."""

import os
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import assert_rows, create_documents_df, edge_case_rows, stored
from wardbook.llm import queries, token_counts

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\u00a0\x1c\x85'.=-aelrstv019é字\U0001f600",
        "  ",
        "'ll",
        "'re",
        "the",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return token_counts.PrefixCounter(**token_counts.read_vocabulary(path))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(FRAGMENTS | st.text(max_size=3), max_size=14).map("".join))
def test_prefix_counts_match_encoding_each_prefix(counter, count, text):
    assert counter.prefix_counts(text).tolist() == [
        count(text[:n]) for n in range(len(text) + 1)
    ]


@pytest.mark.parametrize("unit", ["a", "=", "-", ".", "\n", "0", "ab", "ÃÂ"])
def test_prefix_counts_for_long_repeated_sequences(counter, count, unit):
    text = unit * 140
    assert counter.prefix_counts(text).tolist() == [
        count(text[:n]) for n in range(len(text) + 1)
    ]


def test_total_count_matches_tokenizer_across_unicode_range(counter, count):
    code_points = (
        code for code in range(0, sys.maxunicode, 53) if not 0xD800 <= code < 0xE000
    )
    text = "".join(f" a{chr(code)}'s" for code in code_points)
    assert counter.prefix_counts(text)[-1] == count(text)


def test_sample_corpus_counts_match_tokenizer(spark, sample_dir, count):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    expected_counts = (
        (doc_id, len(text.encode()), count(text)) for doc_id, text in rows
    )
    result_df = queries.token_lengths(spark, sample_dir).drop("fitting_chars")
    assert_rows(result_df, [(*row, row[-1] > 512) for row in expected_counts])


def test_edge_case_counts_match_tokenizer(spark, count):
    docs = token_counts.with_prefix_counts(create_documents_df(spark, edge_case_rows()))
    totals_df = docs.select(
        "doc_id", "key", token_counts.total_tokens(docs.prefix_tokens)
    )
    assert_rows(
        totals_df, [(doc_id, "extra", count(text)) for doc_id, text in edge_case_rows()]
    )


def test_truncation_returns_longest_prefix_within_budget(spark, count):
    text = "Unbelievable  internationalisation, naïvely!"
    budgets = range(-1, 13)
    docs = token_counts.with_prefix_counts(create_documents_df(spark, [(1, text)]))
    truncated_cols = (
        token_counts.truncate_to_budget(docs.text, docs.prefix_tokens, budget)
        for budget in budgets
    )
    prefixes = [text[:n] for n in range(len(text) + 1)]
    expected = [
        max((p for p in prefixes if count(p) <= budget), default="")
        for budget in budgets
    ]
    assert list(docs.select(*truncated_cols).first()) == expected


def test_empty_corpus_returns_no_rows(spark):
    assert (
        token_counts.with_prefix_counts(create_documents_df(spark, [])).collect() == []
    )


def test_rejects_non_byte_level_vocabulary(path):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.read_vocabulary(
            os.path.join(os.path.dirname(path), "word_bpe_49k.json")
        )
