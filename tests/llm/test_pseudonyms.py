"""Tests that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import re
from datetime import datetime
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_rows, create_documents_df, edge_case_rows, stored
from wardbook.llm import pseudonyms, queries

# Dummy key for tests only.
KEY = "test key"

PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (415) 555-0132": "phone",
    "415.555.0132": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Zoé.Doe+7@mail.example.org": "email",
    "0123456789abcdef0123456789abcdef01234567": "secret",
    "0123456789ABCDEF0123456789ABCDEF01234567": "secret",
}
NON_PII_VALUES = (
    "4111111111111112, DE89370400440532013001, 666-05-1120, 192.0.2.256, 1.2.3.4.5, 2023-02-29,"
    " 0001-01-01, version 2.0, 3.4111111111111111, @someone, 12345, deadbeef"
)


def pseudonymize_texts(spark, texts, key=KEY):
    result_df = pseudonyms.pseudonymise(
        create_documents_df(spark, enumerate(texts)), key
    )
    return [row.text for row in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def pseudonym_of(spark):
    return dict(zip(PII_VALUES, pseudonymize_texts(spark, PII_VALUES)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    terms = (
        int(digit) << index % 2
        for index, digit in enumerate(extract_digits(number)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def test_detects_all_pii_types(spark):
    docs = create_documents_df(
        spark, [(1, " and ".join(PII_VALUES)), (2, NON_PII_VALUES), (3, None)]
    )
    expected = [(1, list(PII_VALUES.values())), (2, []), (3, [])]
    assert_rows(docs.select("doc_id", pseudonyms.detect_pii_types(docs.text)), expected)


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonym_of):
    for value, pseudonym in pseudonym_of.items():
        assert pseudonym != value
        assert re.sub(r"\w", "x", pseudonym) == re.sub(r"\w", "x", value)
        if PII_VALUES[value] == "card":
            assert passes_luhn(pseudonym)
        if PII_VALUES[value] == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    assert ip_address(pseudonym_of["192.0.2.17"]).version == 4


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    assert (
        extract_digits(pseudonym_of["4111 1111 1111 1111"])
        == pseudonym_of["4111111111111111"]
    )
    assert extract_digits(pseudonym_of["+1 (415) 555-0132"]) == "1" + extract_digits(
        pseudonym_of["415.555.0132"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonym_of[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_pseudonyms_depend_only_on_value_and_key(spark, pseudonym_of):
    text = f"{'; '.join(PII_VALUES)}.\n{NON_PII_VALUES}"
    assert pseudonymize_texts(spark, [text]) == [
        f"{'; '.join(pseudonym_of.values())}.\n{NON_PII_VALUES}"
    ]
    assert not set(pseudonymize_texts(spark, PII_VALUES, "another key")) & set(
        pseudonym_of.values()
    )


def test_feistel_network_permutes_entire_domain(spark):
    domain = [list(symbols) for symbols in product(range(7), range(10), range(3))]
    domain_df = spark.range(1).select(F.explode(F.lit(domain)).alias("symbols"))
    permuted_df = domain_df.select(
        pseudonyms.feistel(domain_df.symbols, F.lit([7, 10, 3]), key=F.lit(KEY))
    )
    actual = [symbols for (symbols,) in permuted_df.collect()]
    assert sorted(actual) == domain
    assert sum(before == after for before, after in zip(domain, actual)) < 6


def test_round_trip_restores_edge_case_rows_and_sample_corpus(spark, sample_dir):
    rows = [
        *edge_case_rows(),
        (1, " ".join(PII_VALUES)),
        *stored(sample_dir, "documents", "doc_id", "text"),
    ]
    docs = create_documents_df(spark, rows)
    restored_df = pseudonyms.depseudonymise(pseudonyms.pseudonymise(docs, KEY), KEY)
    assert restored_df.columns == docs.columns
    assert_rows(restored_df.select("doc_id", "text"), rows)


def test_replaces_all_sample_pii_except_numbers_with_invalid_check_digit(
    spark, sample_dir
):
    pii_pattern = (
        r"\S+@\S+\w|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) [\d-]{8}|(?i:[0-9a-f]{40})"
    )
    original_texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    rows = queries.pseudonymised_documents(spark, sample_dir).collect()
    assert sum(row.n_replaced for row in rows) > 0
    for row in rows:
        values = re.findall(pii_pattern, original_texts[row.doc_id])
        invalid = [
            value for value in values if value.isdigit() and not passes_luhn(value)
        ]
        assert [value for value in values if value in row.text] == invalid
        assert row.n_replaced == len(values) - len(invalid)
        assert re.split(pii_pattern, row.text) == re.split(
            pii_pattern, original_texts[row.doc_id]
        )


def test_key_is_not_exposed_in_query_plan(spark, capsys):
    result_df = pseudonyms.pseudonymise(
        create_documents_df(spark, [(1, "078-05-1120")]), KEY
    )
    result_df.collect()
    result_df.explain("formatted")
    assert not re.search(f"[0-9a-f]{{64}}|{KEY}", capsys.readouterr().out)


def test_empty_corpus_returns_no_rows(spark):
    assert pseudonyms.pseudonymise(create_documents_df(spark, []), KEY).isEmpty()
