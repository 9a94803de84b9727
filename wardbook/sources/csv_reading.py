"""Read source CSV files: UTF-8, one header per file, and quotes doubled inside quoted fields.

LF and CRLF both terminate a record, can be mixed within a file, and are preserved inside quotes.
Spark's CSV source can't handle this: it assumes one line separator and one column order for all
files, and reads a file with multiline fields in a single task.

Instead, Spark distributes *pieces* of complete records, which each task parses with the ``csv``
module. A small file is a single piece. A large file is read in splits, using the quote state to
find record boundaries. File size therefore affects the query plan but never the resulting rows.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.common.scratch import materialize
from wardbook.common.sizing import with_size_stats

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files at least this large are split into pieces. Gzipped file sizes are scaled by _GZIP_RATIO.
LARGE_FILE_BYTES = 16 * 2**20
_GZIP_RATIO = 4

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Placeholder for a lone CR, which the csv module treats as a newline. Never occurs in decoded text.
_LONE_CR = "\ud800"

_MAX_CELL_CHARS = 2**31 - 1
_RECORDS_PER_BATCH = 5_000

_CHUNK_KEYS = ["source_file", "split", "part"]
_CHUNK_SCHEMA = (
    "source_file string, split long, part int, lines array<binary>, size int, header array<string>,"
    " end_from_outside int, start_from_inside int, end_from_inside int"
)


def read(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read the CSV files at or under ``paths``, mapping fields to columns by each file's header.

    The string ``columns`` are preceded by ``source_file``, ``source_line`` (the line on which the
    record ends) and ``in_header`` (a bitmask with bit i set if the header contains ``columns[i]``).

    A field that is empty, missing from a short record or absent from the header is null. Empty
    lines are skipped. If a header has duplicate column names, the last occurrence is used.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        records = chain.from_iterable(
            _parse_piece(columns, **piece) for piece in pieces
        )
        for batch_records in batched(records, _RECORDS_PER_BATCH):
            yield _to_record_batch(batch_records, columns)

    def read_text(whole_file: bool) -> DataFrame:
        text_df = spark.read.text(
            list(paths), wholetext=whole_file, lineSep="\n", recursiveFileLookup=True
        )
        size_expr = f"_metadata.file_size * if(endswith(_metadata.file_name, '.gz'), {_GZIP_RATIO}, 1)"
        return text_df.filter(
            f"{size_expr} {'<' if whole_file else '>='} {LARGE_FILE_BYTES}"
        )

    pieces_df = read_text(whole_file=True).selectExpr(
        "_metadata.file_path AS source_file",
        "CAST(NULL AS ARRAY<STRING>) AS header",
        "0L AS lines_before",
        "binary(value) AS data",
    )
    if not (lines_df := read_text(whole_file=False)).isEmpty():
        pieces_df = pieces_df.union(_split_at_record_boundaries(lines_df))
    data_ddl = ", ".join(f"`{name}` string" for name in columns)
    metadata_ddl = "source_file string, source_line long, in_header long"
    return pieces_df.mapInArrow(parse_batches, f"{metadata_ddl}, {data_ddl}")


def parse_header(lines: Iterable[str]) -> list[str]:
    """Parse the column names from a file's first record. ``lines`` must have no trailing LF."""
    return next(_parse_records(_strip_bom(lines)), (0, []))[1]


def _strip_bom(lines: Iterable[str]) -> Iterator[str]:
    lines = iter(lines)
    return chain([next(lines, "").lstrip(BYTE_ORDER_MARK)], lines)


def _parse_records(lines: Iterable[str]) -> Iterator[tuple[int, list[str]]]:
    """Yield the ending line number and the fields of each record."""
    has_masked_cr = False

    def prepare_lines() -> Iterator[str]:
        nonlocal has_masked_cr
        for line in lines:
            if "\r" in line[:-1]:
                line, has_masked_cr = line[:-1].replace("\r", _LONE_CR) + line[-1], True
            yield line + "\n"

    csv.field_size_limit(_MAX_CELL_CHARS)
    reader = csv.reader(prepare_lines())
    for fields in filter(None, reader):
        if has_masked_cr:
            fields, has_masked_cr = [
                field.replace(_LONE_CR, "\r") for field in fields
            ], False
        yield reader.line_num, fields


class _FileLayout(NamedTuple):
    """A source file and the index of each requested column in its records."""

    source_file: str
    places: list[int | None]


def _parse_piece(
    columns: Sequence[str],
    source_file: str,
    header: list | None,
    lines_before: int,
    data: bytes,
) -> Iterator[tuple[_FileLayout, int, list[str]]]:
    """Parse a piece into records. If ``header`` is None, the first record is used as the header."""
    lines = data.decode(errors="replace").split("\n")
    records = _parse_records(lines if lines_before else _strip_bom(lines))
    if header is None:
        _, header = next(records, (0, []))
    elif not header:
        raise ValueError(
            f"the header of {source_file} opens a quote and doesn't close it in time"
        )
    index_by_name = {name: index for index, name in enumerate(header)}
    layout = _FileLayout(source_file, [index_by_name.get(name) for name in columns])
    return (
        (layout, lines_before + line_number, fields) for line_number, fields in records
    )


def _to_record_batch(
    records: Sequence[tuple], columns: Sequence[str]
) -> pa.RecordBatch:
    source_files = []
    source_lines = []
    in_header = []
    column_values = [[] for _ in columns]
    for layout, group in groupby(records, key=lambda record: record[0]):
        _, line_numbers, rows = zip(*group)
        values_by_index = dict(enumerate(zip_longest(*rows)))
        nulls = [None] * len(rows)
        for values, index in zip(column_values, layout.places):
            values += values_by_index.get(index, nulls)
        header_mask = sum(
            1 << bit for bit, index in enumerate(layout.places) if index is not None
        )
        source_files += [layout.source_file] * len(rows)
        source_lines += line_numbers
        in_header += [header_mask] * len(rows)
    raw_arrays = (pa.array(values, pa.string()) for values in column_values)
    arrays = [pc.if_else(pc.equal(array, ""), None, array) for array in raw_arrays]
    names = ["source_file", "source_line", "in_header", *columns]
    return pa.record_batch([source_files, source_lines, in_header, *arrays], names)


def _split_at_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Group the lines of large files into pieces of complete records.

    A task can't know whether its lines start inside a quoted field, so it stores them in *chunks*
    with the record boundaries for both cases. A window over that metadata resolves which applies.
    Only the few records that span chunks are shuffled for reassembly.
    """
    line_exprs = ("_metadata.file_path", "_metadata.file_block_start", "binary(value)")
    chunks_df = materialize(
        lines_df.selectExpr(*line_exprs).mapInArrow(_build_chunks, _CHUNK_SCHEMA)
    )
    chunks_df = chunks_df.select(*_CHUNK_KEYS, "lines").join(
        with_size_stats(_resolve_record_boundaries(chunks_df)), _CHUNK_KEYS
    )

    def concat_lines(start: str, end: str) -> str:
        slice_expr = f"slice(lines, {start} + 1, {end} - {start})"
        return rf"array_join(CAST({slice_expr} AS ARRAY<STRING>), '\n')"

    complete_df = chunks_df.filter("start < end").selectExpr(
        "source_file",
        "header",
        "before + start",
        f"binary({concat_lines('start', 'end')})",
    )
    leading_fragment = f"start > 0, seam, before, {concat_lines('0', 'start')}"
    trailing_fragment = (
        f"end < size, seam + 1, before + end, {concat_lines('end', 'size')}"
    )
    reassembled_df = (
        chunks_df.selectExpr(
            "*",
            f"stack(2, {leading_fragment}, {trailing_fragment}) AS (loose, joint, place, text)",
        )
        .filter("loose")
        .groupBy("source_file", "joint")
        .agg(
            F.max("header"),
            F.min("place"),
            F.expr(
                r"binary(array_join(sort_array(collect_list((place, text))).text, '\n'))"
            ),
        )
    )
    return complete_df.union(reassembled_df.drop("joint"))


def _resolve_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Compute the ``start`` and ``end`` line offsets of the complete records in each chunk.

    The result also has ``header`` (the file's header, if an earlier chunk contains it), ``before``
    (the number of preceding lines) and ``seam`` (the grouping key for reassembling the partial
    record that precedes ``start``).
    """
    file_window = Window.partitionBy("source_file").orderBy("split", "part")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(expr: str) -> Column:
        return F.zeroifnull(F.sum(F.expr(f"bigint({expr})")).over(preceding_window))

    # A chunk either resets the quote state to a fixed value, or preserves or flips the incoming one.
    opens_quote = "(end_from_outside < size)"
    stays_open = "coalesce(end_from_inside < size, true)"
    reset_state = F.expr(
        f"if({opens_quote} = {stays_open}, int({opens_quote}) + flips, NULL)"
    )
    last_reset_state = F.zeroifnull(
        F.last(reset_state, ignorenulls=True).over(preceding_window)
    )
    return (
        chunks_df.withColumn(
            "flips", sum_preceding(f"{opens_quote} AND NOT {stays_open}")
        )
        .withColumn("inside", (last_reset_state + F.col("flips")) % 2 == 1)
        .select(
            *_CHUNK_KEYS,
            "size",
            F.expr("if(inside, coalesce(start_from_inside, size), 0) AS start"),
            F.expr(
                "if(inside, coalesce(end_from_inside, size), end_from_outside) AS end"
            ),
            F.first("header", ignorenulls=True).over(preceding_window).alias("header"),
            sum_preceding("size").alias("before"),
            sum_preceding("NOT inside OR start_from_inside IS NOT NULL").alias("seam"),
        )
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group consecutive lines from the same split into ``_CHUNK_SCHEMA`` rows."""
    dtypes = [pa.string(), pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.int32()]
    dtypes += [pa.list_(pa.string()), pa.int32(), pa.int32(), pa.int32()]
    for part, batch in enumerate(batches):
        files, splits, lines = batch.columns
        run_ends = (
            pc.run_end_encode(column).run_ends.to_numpy() for column in (files, splits)
        )
        for start, end in pairwise([0, *np.union1d(*run_ends)]):
            chunk_lines = lines[start:end].to_pylist()
            metadata = _scan_chunk(
                [line.decode(errors="replace") for line in chunk_lines]
            )
            row = (
                files[start].as_py(),
                splits[start].as_py(),
                part,
                chunk_lines,
                len(chunk_lines),
                *metadata,
            )
            arrays = [
                pa.array([value], dtype)
                for value, dtype in zip(row, dtypes, strict=True)
            ]
            yield pa.record_batch(
                arrays, [field_ddl.split()[0] for field_ddl in _CHUNK_SCHEMA.split(",")]
            )


def _scan_chunk(
    lines: list[str],
) -> tuple[list[str] | None, int, int | None, int | None]:
    """Return a chunk's first record and its record boundaries for both initial quote states."""
    # An unterminated record consumes the appended sentinel line, so it ends beyond the chunk.
    end, header = next(_parse_records(_strip_bom([*lines, ""])), (0, None))
    header = header if end <= len(lines) else []
    quote_line_indices = [index for index, line in enumerate(lines) if '"' in line]

    def find_record_ends(prefix: list[str]) -> list[int]:
        """Return record end offsets among lines with a quote; other lines can't change the state."""
        records = _parse_records(
            [*prefix, *(lines[index] for index in quote_line_indices), ""]
        )
        return [
            end - len(prefix)
            for end, _ in records
            if end - len(prefix) <= len(quote_line_indices)
        ]

    def find_unterminated_start(ends: list[int]) -> int:
        return [*quote_line_indices, len(lines)][max(ends, default=0)]

    outside_ends = find_record_ends([])
    inside_ends = find_record_ends(['"'])
    if not inside_ends:
        return header, find_unterminated_start(outside_ends), None, None
    return (
        header,
        find_unterminated_start(outside_ends),
        quote_line_indices[inside_ends[0] - 1] + 1,
        find_unterminated_start(inside_ends),
    )
