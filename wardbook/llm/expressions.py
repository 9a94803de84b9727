"""Text and array column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def text_or_empty(docs_df: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs_df["text"], F.lit(""))


def row_key(docs_df: DataFrame) -> Column:
    """Return a non-null, 16-byte hash key that identifies a row by ``doc_id`` and ``text``."""
    composite_key = F.concat_ws(
        ":", F.xxhash64(docs_df["text"]), docs_df["doc_id"].cast("string")
    )
    return F.unhex(F.md5(composite_key))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a nested lambda reuses it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of matches of ``pattern`` as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def map_sliding_windows(
    items: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each window of ``width`` items. Shorter arrays yield none."""
    return bind(
        items,
        lambda array: F.transform(
            F.slice(array, 1, F.greatest(F.size(array) - width + 1, F.lit(0))),
            lambda _, start: func(window_at(array, start, width), start),
        ),
    )


def window_at(items: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` items from index ``start``, with nulls for out-of-bounds indices.

    Avoids ``slice``, which is linear in the full array length and would be quadratic on long texts.
    """
    return [F.get(items, start + offset) for offset in range(width)]


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``(start, end)`` spans. Spans must not be nested."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, index).start > F.get(sorted_spans, index - 1).end,
                F.lit(True),
            )

        return F.zip_with(
            F.filter(sorted_spans, lambda _, index: has_gap_before(index)),
            F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1)),
            lambda first, last: F.struct(
                first.start.alias("start"), last.end.alias("end")
            ),
        )

    return bind(F.sort_array(F.coalesce(spans, F.array())), merge)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint ``(start, end)`` spans as a long."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
