"""Helpers for building and checking small test corpora. All text here is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.common.frames import create_small_df
from wardbook.schema import LONG, TEXT, struct

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key words data spans label fold row copy node hits findings bytes".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words with very few duplicates."""
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(n_words)
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicates, unusual whitespace and case, and a long text."""
    duplicate_text = " ".join(random_words(Random(1), 60))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, duplicate_text),
        (903, duplicate_text),
        (903, "the same id with another text"),
        (None, "a row without an id"),
        (None, None),
        (904, "ÉCOLE école ECOLE\u00a0ecole\u2028\U0001f600\x00x \u212a"),
        (905, " ".join(random_words(Random(2), 30_000))),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, adding columns to test name collisions."""
    docs = create_small_df(spark, rows, struct(doc_id=LONG, text=TEXT))
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Structs are compared as tuples."""

    def normalize(value: object) -> object:
        if isinstance(value, tuple | list):
            return (tuple if isinstance(value, tuple) else list)(map(normalize, value))
        return value

    assert sorted(map(normalize, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def to_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    position_set = set(positions)
    starts = sorted(pos for pos in position_set if pos - 1 not in position_set)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in position_set if pos + 1 not in position_set),
        )
    )
