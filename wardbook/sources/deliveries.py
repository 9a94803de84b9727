"""Daily deliveries: one CSV per stored table and day, at ``<source>/<yyyy-MM-dd>/<table>.csv``.

``<table>.csv`` is a file, or a folder of part files that have the same columns in any order. For
duplicate keys in a batch the last record wins, ordered by the optional ``line_id`` column or else
by position in the files. Part files ending in ``.gz`` are gzipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import batched, groupby, product
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.concurrency import run_concurrently
from wardbook.common.files import Files
from wardbook.common.frames import create_small_df
from wardbook.schema import LONG, TABLES, TEXT, TableSpec, struct
from wardbook.sources import csv_files, csv_reading

# Sort columns for the records returned by ``Batches.lines``.
LINE_ORDER = ("batch_date", "line_id", "place")

# Feeds are written as gzipped part files. Gzip is not splittable, so keep each file small.
LINES_PER_PART = 50_000

_DAY_FOLDER = re.compile(r"\d{4}-\d{2}-\d{2}")


class MissingFilesError(FileNotFoundError):
    """Raised when the source folder or a required delivery file is missing."""


@dataclass(frozen=True)
class Batches:
    """Daily files for one table, whose headers all contain the columns in ``named``."""

    spec: TableSpec
    named: frozenset[str]
    paths: Mapping[date, str]

    def only(self, days: Iterable[date]) -> Batches:
        """Return the batches for the given days."""
        return replace(self, paths={day: self.paths[day] for day in days})

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all files in one scan, returning the ``LINE_ORDER`` columns and raw string values.

        ``odd_header`` flags records from a part file whose header has different columns than the
        first. ``digest`` is a hash of a record's values and position.
        """
        columns = [*TABLES[self.spec.name].columns, "line_id"]
        if self.paths:
            raw_df = csv_reading.read(spark, [*self.paths.values()], columns)
        else:
            metadata = struct(source_file=TEXT, source_line=LONG, in_header=LONG)
            raw_df = create_small_df(
                spark, [], struct(metadata, **dict.fromkeys(columns, TEXT))
            )
        expected_mask = sum(
            1 << i for i, name in enumerate(columns) if name in self.named
        )
        values_sql = ", ".join(f"ifnull({name}, '')" for name in columns)
        return raw_df.selectExpr(
            "try_cast(line_id AS BIGINT) AS line_id",
            f"{self._day_of_file()} AS batch_date",
            *self.spec.columns,
            "struct(substring_index(source_file, '/', -1) AS file, source_line) AS place",
            f"in_header % {1 << columns.index('line_id')} != {expected_mask} AS odd_header",
            f"hash(in_header, if(line_id IS NULL, source_line, 0), {values_sql}) AS digest",
        )

    def _day_of_file(self) -> str:
        *earlier_days, last_day = self.paths or [date.min]
        date_exprs = [
            f"if(contains(source_file, '/{day}/{self.spec.name}.csv'), DATE '{day}', NULL)"
            for day in earlier_days
        ]
        return (
            f"coalesce({''.join(f'{expr}, ' for expr in date_exprs)}DATE '{last_day}')"
        )


@dataclass(frozen=True)
class Deliveries:
    """Delivery folders, indexed by date."""

    spark: SparkSession
    folders: Mapping[date, str]

    @classmethod
    def under(
        cls, spark: SparkSession, source: str, day: date | None = None
    ) -> Deliveries:
        """Discover date folders in ``source``, or use it as the folder for ``day`` if given."""
        files = Files(spark, source)
        if not files.exists(source):
            raise MissingFilesError(f"there is no source folder {source}")
        if day:
            return cls(spark, {day: source})
        names = filter(_DAY_FOLDER.fullmatch, files.names(source))
        return cls(
            spark, {date.fromisoformat(name): f"{source}/{name}" for name in names}
        )

    @property
    def days(self) -> list[date]:
        """The delivery dates, oldest first."""
        return sorted(self.folders)

    def only(self, days: Iterable[date]) -> Deliveries:
        """Return the deliveries for the given days."""
        return replace(self, folders={day: self.folders[day] for day in days})

    def path(self, day: date, spec: TableSpec) -> str:
        """Return the expected path of the table's file for ``day``."""
        return f"{self.folders[day]}/{spec.name}.csv"

    def stamp(self, day: date, spec: TableSpec) -> str | None:
        """Return a fingerprint that changes when the file is rewritten, or None if it's missing."""
        files = Files(self.spark, self.folders[day])
        path = self.path(day, spec)
        return files.stamp(path) if files.exists(path) else None

    def batches(self, spec: TableSpec, day: date) -> Batches:
        """Return a table's batch for ``day``, with the columns of its first non-empty header."""
        files = Files(self.spark, self.folders[day])
        path = self.path(day, spec)
        parts = (
            [f"{path}/{n}" for n in files.names(path)]
            if files.is_folder(path)
            else [path]
        )
        headers = (csv_reading.parse_header(files.lines(part)) for part in parts)
        header_columns = frozenset(spec.columns).intersection(
            next(filter(None, headers), ())
        )
        return Batches(spec.supplied_by(header_columns), header_columns, {day: path})

    def missing_files(self, specs: Sequence[TableSpec]) -> list[tuple[date, TableSpec]]:
        """Return the ``(day, spec)`` pairs that have no file."""
        missing = []
        for day, folder in sorted(self.folders.items()):
            files = Files(self.spark, folder)
            missing += [
                (day, spec) for spec in specs if not files.exists(self.path(day, spec))
            ]
        return missing

    def require_files(self, specs: Sequence[TableSpec]) -> None:
        """Raise ``MissingFilesError`` listing all missing paths if any day lacks a table's file."""
        if missing := [self.path(day, spec) for day, spec in self.missing_files(specs)]:
            raise MissingFilesError(f"missing from the delivery: {', '.join(missing)}")

    def grouped(
        self, specs: Sequence[TableSpec], max_days: int
    ) -> Iterator[list[Batches]]:
        """Yield the tables' batches, oldest first, grouping consecutive days with equal columns."""
        by_day = run_concurrently(
            self.spark, lambda d: [self.batches(s, d) for s in specs], self.days
        )
        for _, group in groupby(
            self.days, lambda day: [batch.named for batch in by_day[day]]
        ):
            for days in batched(group, max_days):
                yield [
                    replace(
                        batch, paths={day: self.path(day, batch.spec) for day in days}
                    )
                    for batch in by_day[days[0]]
                ]


def replay_feeds(
    spark: SparkSession, feeds: Mapping[TableSpec, DataFrame], source: str
) -> Deliveries:
    """Rebuild daily delivery files from archived feeds so they can be reloaded.

    Every date found in any feed or already in ``source`` gets one file per table, header-only if
    there are no records. Existing files are moved to ``_replaced``.
    """
    files, run_id = Files(spark, source), uuid4().hex
    staging_dir = f"{source}/_staging-{run_id}"
    existing = Deliveries.under(spark, source)
    for day, spec in product(existing.days, feeds):
        if files.exists(existing.path(day, spec)):
            files.move(
                existing.path(day, spec),
                f"{source}/_replaced/{run_id}/{day}/{spec.name}.csv",
            )

    def write_feed(spec: TableSpec) -> None:
        folder = f"{staging_dir}/{spec.name}"
        writer = csv_files.csv_writer(feeds[spec]).option(
            "maxRecordsPerFile", LINES_PER_PART
        )
        writer.partitionBy("batch_date").csv(folder, compression="gzip")
        for partition in files.names(folder):
            day = partition.removeprefix("batch_date=")
            files.move(f"{folder}/{partition}", f"{source}/{day}/{spec.name}.csv")

    run_concurrently(spark, write_feed, feeds)
    deliveries = Deliveries.under(spark, source)
    for day, spec in deliveries.missing_files(list(feeds)):
        header = ",".join(name for name in feeds[spec].columns if name != "batch_date")
        files.publish(deliveries.path(day, spec), f"{header}\n")
    return deliveries
