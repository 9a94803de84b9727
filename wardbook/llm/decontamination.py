"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted by keeping the minimum of every w consecutive word
k-gram hashes (Schleimer, Wilkerson and Aiken, 2003), so any shared run of k + w - 1 words has a
common fingerprint. Fingerprints are joined, and each match is extended word by word in both
directions. Hashes only generate candidates, so there are no false positives or false negatives.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import union_all
from wardbook.common.scratch import working_folder
from wardbook.llm.expressions import (
    bind,
    count_matches,
    total_span_length,
    lower_ascii,
    extract_matches,
    merge_spans,
    row_key,
    map_sliding_windows,
    text_or_empty,
    window_at,
)
from wardbook.llm.steps import (
    get_texts_by_keys,
    materialize_with_shuffle_cleanup,
    exclude_by_keys,
)

# Java regex uses a lookup table for single characters, which is much faster than testing ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"

# Broadcast up to this many benchmark fingerprints (8 bytes each). Above that, use a shuffle join.
MAX_BROADCAST_FINGERPRINTS = 4_000_000


@dataclass(frozen=True)
class _WinnowingScheme:
    """Selects the minimum hash of every ``stride`` consecutive k-grams, where k is ``gram``."""

    gram: int
    stride: int

    def fingerprints(self, hashes: Column) -> Column:
        """Winnow word hashes into an array of ``(fingerprint, gram, place)`` structs."""
        # Pack the position into the low 32 bits so the minimum carries it and ties break leftmost.
        position_mask = (1 << 32) - 1

        def hash_with_position(gram: list[Column], position: Column) -> Column:
            return F.xxhash64(*gram).bitwiseAND(~position_mask).bitwiseOR(position)

        def select_min(packed_hashes: list[Column], _: Column) -> Column:
            return (
                F.least(*packed_hashes) if len(packed_hashes) > 1 else packed_hashes[0]
            )

        def build_fingerprint(position: Column) -> Column:
            fingerprint = F.xxhash64(*window_at(hashes, position, self.gram)).alias(
                "fingerprint"
            )
            return F.struct(
                fingerprint, F.lit(self.gram).alias("gram"), position.alias("place")
            )

        minima = F.array_distinct(
            map_sliding_windows(
                map_sliding_windows(hashes, self.gram, hash_with_position),
                self.stride,
                select_min,
            )
        )
        positions = F.transform(
            minima, lambda packed: packed.bitwiseAND(position_mask).cast("int")
        )
        return F.transform(positions, build_fingerprint)


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Report which words of each document match a window of a benchmark item.

    ``benchmark_df`` has ``item_id`` and ``text``. A window is any ``window`` consecutive words of
    an item, or the entire item if shorter. The report has ``n_words``, ``n_hit``, the matched
    ``spans`` as 0-based, half-open word ranges, and the sorted ``item_ids`` as strings.

    Items without words match nothing, duplicate items count once, and a null item id is reported
    as an empty string. ``gram`` only affects performance.
    """
    overlaps_df = _compute_overlaps(docs_df, benchmark_df, window, gram)
    word_counts_df = docs_df.select(
        "doc_id",
        row_key(docs_df).alias("key"),
        count_matches(text_or_empty(docs_df), _WORD).alias("n_words"),
    )
    spans = F.coalesce("spans", F.array())
    return word_counts_df.join(overlaps_df, "key", "left").select(
        "doc_id",
        "n_words",
        total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop documents that overlap a benchmark item, as defined by ``find_overlaps``."""
    return exclude_by_keys(
        docs_df, _compute_overlaps(docs_df, benchmark_df, window, gram)
    )


def _words(df: DataFrame) -> Column:
    return extract_matches(lower_ascii(text_or_empty(df)), _WORD)


def _winnow(words: Column, schemes: list[_WinnowingScheme]) -> Column:
    return bind(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.concat(*(scheme.fingerprints(hashes) for scheme in schemes)),
    )


def _compute_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` for each contaminated row ``key``."""
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    with working_folder(docs_df.sparkSession, "decontamination") as folder:
        schemes, index_df = _build_index(benchmark_df, window, gram)
        index_df = materialize_with_shuffle_cleanup(index_df, folder)
        hits_df = materialize_with_shuffle_cleanup(
            _match_fingerprints(docs_df, schemes, index_df), folder
        )
        candidates_df = get_texts_by_keys(docs_df, hits_df).join(hits_df, "key")
        hits_with_context = bind(
            _words(candidates_df),
            lambda words: _add_context(words, candidates_df["hits"], window),
        )
        matches_df = _extend_matches(
            candidates_df.select("key", F.inline(hits_with_context)), index_df
        )
        word_span = F.struct(
            F.col("word").alias("start"), (F.col("word") + 1).alias("end")
        )
        return materialize_with_shuffle_cleanup(
            matches_df.select(
                "key", "item_id", F.explode(F.sequence("first", "last")).alias("word")
            )
            .groupBy("key")
            .agg(
                F.collect_set(word_span).alias("spans"),
                F.collect_set("item_id").alias("item_ids"),
            )
            .select(
                "key",
                merge_spans(F.col("spans")).alias("spans"),
                F.sort_array("item_ids").alias("item_ids"),
            )
        )


def _build_index(
    benchmark_df: DataFrame, window: int, gram: int
) -> tuple[list[_WinnowingScheme], DataFrame]:
    """Return the winnowing schemes for documents, and the benchmark fingerprints with context.

    Short items need a shorter stride or shorter k-grams, so there are up to ``gram`` schemes.
    """
    tokenised_df = (
        benchmark_df.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
            _words(benchmark_df).alias("words"),
        )
        .withColumn("needed", F.least(F.size("words"), F.lit(window)))
        .withColumn("scheme", F.least("needed", F.lit(gram)))
    )
    min_lengths = (
        tokenised_df.filter("needed > 0").groupBy("scheme").min("needed").collect()
    )
    schemes = [
        _WinnowingScheme(size, min_length - size + 1)
        for size, min_length in min_lengths or [(gram, window)]
    ]
    words = F.col("words")
    index_df = union_all(
        tokenised_df.filter(F.col("scheme") == scheme.gram).select(
            "item_id",
            "needed",
            F.inline(_add_context(words, _winnow(words, [scheme]), window)),
        )
        for scheme in schemes
    )
    return schemes, index_df.drop("place").distinct()


def _match_fingerprints(
    docs_df: DataFrame, schemes: list[_WinnowingScheme], index_df: DataFrame
) -> DataFrame:
    """For each row ``key``, collect the fingerprints that also appear in the benchmark index."""
    fingerprints_df = index_df.select("fingerprint").distinct()
    if index_df.count() <= MAX_BROADCAST_FINGERPRINTS:
        fingerprints_df = F.broadcast(fingerprints_df)
    return (
        docs_df.select(row_key(docs_df).alias("key"), "text")
        .select("key", F.inline(_winnow(_words(docs_df), schemes)))
        .join(fingerprints_df, "fingerprint", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("fingerprint", "gram", "place")).alias("hits"))
    )


def _add_context(words: Column, fingerprints: Column, window: int) -> Column:
    """Add the context words ``ahead`` of and ``behind`` each fingerprint position, nearest first."""

    def attach_context(fingerprint: Column) -> Column:
        behind = F.array(
            *reversed(window_at(words, fingerprint.place - window, window))
        )
        ahead = F.array(*window_at(words, fingerprint.place, window))
        return fingerprint.withField("ahead", ahead).withField("behind", behind)

    return F.transform(fingerprints, attach_context)


def _extend_matches(hits_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` word index of each hit that extends to a full item window."""

    def count_matching_words(direction: str) -> Column:
        is_equal = F.zip_with(
            hits_df[direction],
            index_df[direction],
            lambda a, b: (a == b).eqNullSafe(True),
        )
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    return (
        hits_df.join(index_df, ["fingerprint", "gram"])
        .select(
            "key",
            "item_id",
            "needed",
            (F.col("place") - count_matching_words("behind")).alias("first"),
            (F.col("place") + count_matching_words("ahead") - 1).alias("last"),
        )
        .filter("last - first + 1 >= needed")
    )
