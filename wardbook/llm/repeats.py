"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A BWT of the whole corpus would not fit on one machine, so suffixes are first partitioned into
buckets such that all occurrences of a repeated window land in the same bucket:

1. Each window is assigned an *anchor*: its minimizer, the n-gram with the lowest hash. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a *piece*.
2. A piece with a unique anchor cannot repeat, so it is dropped before its bytes are shuffled.
   Identical pieces are deduplicated into one row with a copy count.
3. Pieces are bucketed by anchor, each bucket is split into shards, and a BWT is built per shard.
4. The BWTs of each bucket are merged. Suffixes with a common prefix of at least one window form an
   interval, which is a repeat if the copy counts of its pieces sum to two or more.

Skewed anchors with too many distinct pieces for one bucket, typically from boilerplate, are
processed recursively with longer n-grams. Hashes only partition the windows; equality is decided
by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.common.scratch import working_folder
from wardbook.llm import burrows_wheeler
from wardbook.llm.batches import (
    concat_bytes,
    changes,
    byte_lengths,
    to_list_array,
    lengths_to_offsets,
    batched_text_udf,
    to_struct_array,
)
from wardbook.llm.expressions import (
    total_span_length,
    merge_spans,
    row_key,
    text_or_empty,
)
from wardbook.llm.steps import materialize_with_shuffle_cleanup

# Target bucket size, small enough for a bucket's arrays to fit in the CPU cache.
BUCKET_BYTES = 1 << 17
SHARDS_PER_BUCKET = 2

# An anchor whose distinct pieces exceed this total size is skewed, and is split by longer n-grams.
MAX_ANCHOR_BYTES = 1 << 19

# Periodic text has the same anchor throughout, so pieces are capped at about this many windows.
_MAX_PIECE_WINDOWS = 512

_HASH_BASE = 0x9E3779B97F4A7C15
_PIECES_SCHEMA = "array<struct<anchor: long, start: int, length: int, sightings: int>>"


def remove_repeated_substrings(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Occurrences may
    overlap or be in the same text. All of them are removed, so duplicate rows of at least
    ``window`` bytes end up empty.

    The result has ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte
    ranges, the ``kept`` bytes, and their decoded ``text``, where partial characters become U+FFFD.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.select(
        "doc_id",
        row_key(docs).alias("key"),
        text_or_empty(docs).cast("binary").alias("data"),
    )
    gram_sizes = sorted({max(1, window // 4), max(1, 3 * window // 4), window})
    strings = texts.select("key", "data", F.lit(1).cast("long").alias("copies"))
    spans = F.col("spans")
    return (
        texts.join(_find_repeated_windows(strings, window, gram_sizes), "key", "left")
        .select(
            "doc_id",
            "data",
            merge_spans(_to_byte_spans(F.col("runs"), window)).alias("spans"),
        )
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            total_span_length(spans).alias("n_removed"),
            "spans",
            _remove_spans(F.col("data"), spans).alias("kept"),
        )
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _to_byte_spans(runs: Column, window: int) -> Column:
    return F.transform(runs, lambda run: _span(run.start, run.end + window - 1))


def _remove_spans(data: Column, spans: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _find_repeated_windows(
    strings: DataFrame,
    window: int,
    gram_sizes: Sequence[int],
    output_folder: str | None = None,
) -> DataFrame:
    """Return, per ``key``, the ``runs`` of offsets in ``data`` where a repeated window starts."""
    spark = strings.sparkSession
    with working_folder(spark, "repeats") as folder:
        candidates = _find_candidate_pieces(strings, window, gram_sizes[0], folder)
        piece_key = F.unhex(F.substring(F.sha2("data", 256), 1, 32))
        pieces = candidates.groupBy("anchor", "data").agg(
            F.sum("copies").alias("copies")
        )
        pieces = materialize_with_shuffle_cleanup(pieces, folder).withColumn(
            "key", piece_key
        )

        anchor_sizes = pieces.groupBy("anchor").agg(
            F.sum(F.length("data")).alias("bytes")
        )
        anchor_sizes = materialize_with_shuffle_cleanup(anchor_sizes, folder)
        is_skewed = (F.col("bytes") > MAX_ANCHOR_BYTES) & F.lit(len(gram_sizes) > 1)
        total_bytes, has_skew = anchor_sizes.agg(
            F.sum("bytes"), F.bool_or(is_skewed)
        ).first()
        if has_skew:
            skewed_anchors = materialize_with_shuffle_cleanup(
                anchor_sizes.filter(is_skewed), folder
            )
            skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi").select(
                "key", "data", "copies"
            )
            skewed_repeats = _find_repeated_windows(
                materialize_with_shuffle_cleanup(skewed_pieces, folder),
                window,
                gram_sizes[1:],
                folder,
            )
            repeats = _merge_buckets(
                pieces.join(skewed_anchors, "anchor", "left_anti"), window, total_bytes
            )
            repeats = repeats.unionByName(
                skewed_repeats.select("key", F.inline("runs"))
            )
        else:
            repeats = _merge_buckets(pieces, window, total_bytes or 0)

        repeats = materialize_with_shuffle_cleanup(
            repeats.withColumnRenamed("key", "piece"), folder
        )
        run = _span(F.col("offset") + F.col("start"), F.col("offset") + F.col("end"))
        return materialize_with_shuffle_cleanup(
            candidates.select("key", "offset", piece_key.alias("piece"))
            .join(repeats, "piece")
            .groupBy("key")
            .agg(F.collect_set(run).alias("runs"))
            .select("key", merge_spans(F.col("runs")).alias("runs")),
            output_folder,
        )


def _find_candidate_pieces(
    strings: DataFrame, window: int, gram: int, output_folder: str
) -> DataFrame:
    """Return the ``data`` and ``offset`` of each piece whose ``anchor`` occurs more than once."""
    split_udf = batched_text_udf(
        partial(_split_into_pieces, window=window, gram=gram), _PIECES_SCHEMA
    )
    with working_folder(strings.sparkSession, "anchors") as folder:
        pieces = strings.select("key", "copies", split_udf("data").alias("pieces"))
        pieces = materialize_with_shuffle_cleanup(
            pieces.select("key", "copies", F.inline_outer("pieces")), folder
        )
        anchor_counts = pieces.groupBy("anchor").agg(
            F.expr("sum(copies * sightings) AS sightings")
        )
        repeated_anchors = materialize_with_shuffle_cleanup(
            anchor_counts.filter("sightings > 1").select("anchor"), folder
        )
        candidates = materialize_with_shuffle_cleanup(
            pieces.join(repeated_anchors, "anchor", "left_semi")
            .groupBy("key")
            .agg(F.collect_set(F.struct("start", "length", "anchor")).alias("pieces")),
            output_folder,
        )
    # Adjacent pieces overlap, so when sorted they compress to little more than the source text.
    pieces_with_data = F.transform(
        F.sort_array("pieces"),
        lambda piece: F.struct(
            piece.anchor.alias("anchor"),
            piece.start.alias("offset"),
            F.substring("data", piece.start + 1, piece.length).alias("data"),
        ),
    )
    return materialize_with_shuffle_cleanup(
        strings.join(candidates, "key").select(
            "key", "copies", F.inline(pieces_with_data)
        ),
        output_folder,
    )


def _merge_buckets(pieces: DataFrame, window: int, total_bytes: int) -> DataFrame:
    """Return the piece ``key``, ``start`` and ``end`` of each run of repeated windows."""

    def build_shard_bwt(group_key: tuple, shard: pa.Table) -> pa.Table:
        data = shard["data"].combine_chunks()
        lengths = byte_lengths(data)
        return pa.table(
            {
                "bucket": [group_key[0]],
                "symbols": [
                    burrows_wheeler.transform(concat_bytes(data), lengths).tobytes()
                ],
                "keys": [shard["key"].to_pylist()],
                "lengths": [lengths],
                "copies": [shard["copies"].to_numpy()],
            }
        )

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _find_repeated_runs(shards, window)

    bucket = F.pmod(F.xxhash64("anchor"), F.lit(total_bytes // BUCKET_BYTES + 1))
    shard = F.pmod(F.xxhash64("data"), F.lit(SHARDS_PER_BUCKET))
    bwt_schema = "bucket long, symbols binary, keys array<binary>, lengths array<long>, copies array<long>"
    return (
        pieces.select(
            bucket.alias("bucket"), shard.alias("shard"), "key", "data", "copies"
        )
        .groupBy("bucket", "shard")
        .applyInArrow(build_shard_bwt, bwt_schema)
        .groupBy("bucket")
        .applyInArrow(merge_shards, "key binary, start int, end int")
    )


def _find_repeated_runs(shards: pa.Table, window: int) -> pa.Table:
    """Merge one bucket's BWTs and map the repeated intervals back to offsets in their pieces."""
    keys, lengths, copies = (
        shards[name].combine_chunks().flatten()
        for name in ("keys", "lengths", "copies")
    )
    buffers = shards["symbols"].to_pylist()
    symbols = [np.frombuffer(buffer, burrows_wheeler.SYMBOL) for buffer in buffers]
    merged = burrows_wheeler.MergedBwt(symbols, window)
    piece_ids, suffix_lengths = merged.locate()
    has_full_window = suffix_lengths >= window
    interval_ids = np.cumsum(merged.common[has_full_window] < window)
    piece_ids = piece_ids[has_full_window]
    suffix_lengths = suffix_lengths[has_full_window]
    is_repeated = (
        np.bincount(interval_ids, copies.to_numpy()[piece_ids])[interval_ids] > 1
    )
    piece_ids = piece_ids[is_repeated].astype(np.int64)
    suffix_lengths = suffix_lengths[is_repeated]

    positions = np.sort(
        piece_ids << 32 | lengths.to_numpy()[piece_ids] - suffix_lengths
    )
    first_indices = np.flatnonzero(changes(positions - np.arange(len(positions))))
    starts = positions[first_indices].astype(np.int32)
    ends = starts + np.diff(first_indices, append=len(positions)).astype(np.int32)
    return pa.table(
        {"key": keys.take(positions[first_indices] >> 32), "start": starts, "end": ends}
    )


def _split_into_pieces(texts: pa.Array, window: int, gram: int) -> pa.Array:
    """Split each text into pieces. ``sightings`` counts a piece's distinct anchor positions."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    hashes = _ngram_hashes(concat_bytes(texts), gram)
    minimizers = _minimizer_positions(hashes, window - gram + 1)
    is_start = changes(minimizers)
    is_start[offsets[offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(minimizers))[1:], offsets[text_indices + 1] - window + 1
    )
    in_bounds = starts < ends
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = hashes[minimizers[starts]].view(np.int64)

    offsets_in_run = starts - np.maximum.accumulate(
        starts * changes(text_indices, anchors)
    )
    first_indices = np.flatnonzero(
        changes(text_indices, anchors, offsets_in_run // _MAX_PIECE_WINDOWS)
    )
    anchor_counts = np.diff(first_indices, append=len(starts))
    pieces = to_struct_array(
        anchor=anchors[first_indices],
        start=(starts - offsets[text_indices])[first_indices].astype(np.int32),
        length=(
            ends[first_indices + anchor_counts - 1] - starts[first_indices] + window - 1
        ).astype(np.int32),
        sightings=anchor_counts.astype(np.int32),
    )
    return to_list_array(pieces, text_indices[first_indices], len(texts))


def _ngram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Compute a polynomial hash of every ``gram``-byte n-gram by repeatedly doubling the width."""
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_BASE)
    width = 1
    while width < gram:
        step = min(width, gram - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, width, 1 << 64)) + hashes[step:]
        )
        width += step
    return hashes


def _minimizer_positions(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``count`` hashes.

    Only the high 32 bits are compared, and ties go to the leftmost position.
    """
    low_mask = np.uint64((1 << 32) - 1)
    packed = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < count:
        step = min(width, count - width)
        packed = np.minimum(packed[:-step], packed[step:])
        width += step
    return packed.astype(np.uint32)
