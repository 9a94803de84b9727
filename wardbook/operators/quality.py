"""Declarative data quality tests for stored tables and marts, and minimum row count checks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardbook.common.frames import TableReader, union_with_table_name, union_all
from wardbook.common.sizing import with_size_stats
from wardbook.schema import COST_MART, PATIENT_MART, READMISSION_MART, TABLES, TableSpec


@dataclass(frozen=True)
class Expectation(ABC):
    """A data quality test on a single column."""

    table: str
    column: str
    test: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.test}"

    @abstractmethod
    def offending_rows(self, read: TableReader) -> DataFrame:
        """Return the rows that fail the test."""

    def failures(self, read: TableReader) -> DataFrame:
        """Return one row per failure."""
        return self.offending_rows(read)


@dataclass(frozen=True)
class _RowExpectation(Expectation):
    offence: str

    def offending_rows(self, read: TableReader) -> DataFrame:
        return read(self.table).filter(self.offence)


class _UniqueExpectation(Expectation):
    def offending_rows(self, read: TableReader) -> DataFrame:
        df = read(self.table)
        duplicate_keys = with_size_stats(self.failures(read))
        return df.join(duplicate_keys, self.column, "left_semi").selectExpr(*df.columns)

    def failures(self, read: TableReader) -> DataFrame:
        non_null_df = read(self.table).filter(f"{self.column} IS NOT NULL")
        return non_null_df.groupBy(self.column).count().filter("count > 1")


@dataclass(frozen=True)
class _ForeignKeyExpectation(Expectation):
    parent: str

    def offending_rows(self, read: TableReader) -> DataFrame:
        df = read(self.table).filter(f"{self.column} IS NOT NULL")
        parent_keys = read(self.parent).selectExpr(self.column)
        return df.join(parent_keys, self.column, "left_anti").selectExpr(*df.columns)


def unique(table: str, column: str) -> Expectation:
    """Expect non-null values to be unique. Each duplicated value counts as one failure."""
    return _UniqueExpectation(table, column, "unique")


def not_null(table: str, column: str) -> Expectation:
    """Expect the column to contain no nulls. Empty strings pass."""
    return _RowExpectation(table, column, "not_null", f"{column} IS NULL")


def accepted_range(
    table: str, column: str, low: int | None = None, high: int | None = None
) -> Expectation:
    """Expect values within the inclusive bounds. At least one bound is required. Nulls pass."""
    bounds = {"<": low, ">": high}
    out_of_range = [
        f"{column} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    if not out_of_range:
        raise ValueError("a range needs at least one bound")
    return _RowExpectation(table, column, "accepted_range", " OR ".join(out_of_range))


def accepted_values(table: str, column: str, values: Sequence[str]) -> Expectation:
    """Expect strings to match one of ``values`` exactly. Nulls pass."""
    in_list = ", ".join(map(repr, values))
    return _RowExpectation(
        table, column, "accepted_values", f"{column} NOT IN ({in_list})"
    )


def max_length(table: str, column: str, width: int) -> Expectation:
    """Expect strings to have at most ``width`` code points. Nulls pass."""
    return _RowExpectation(table, column, "max_length", f"length({column}) > {width}")


def references(table: str, column: str, parent: str) -> Expectation:
    """Expect foreign keys to exist in the ``parent`` column of the same name. Nulls pass."""
    return _ForeignKeyExpectation(table, column, "references", parent)


def _build_constraint_tests(spec: TableSpec) -> Iterator[Expectation]:
    for field in spec.fields:
        if field.required:
            yield not_null(spec.name, field.name)
        if field.width:
            yield max_length(spec.name, field.name, field.width)
        if field.bounds:
            yield accepted_range(spec.name, field.name, *field.bounds)
        if field.allowed:
            yield accepted_values(spec.name, field.name, field.allowed)
        if field.parent:
            yield references(spec.name, field.name, field.parent)


SOURCE_TESTS = (
    *(
        test(spec.name, spec.key)
        for spec in TABLES.values()
        for test in (unique, not_null)
    ),
    not_null("hospitals", "state"),
    not_null("admissions", "patient_id"),
    not_null("admissions", "admit_date"),
)

# Load-time constraints as tests, to catch stored rows that bypassed load validation.
CONSTRAINT_TESTS = tuple(
    test for spec in TABLES.values() for test in _build_constraint_tests(spec)
)

MART_TESTS = (
    not_null(READMISSION_MART, "hospital_id"),
    not_null(READMISSION_MART, "readmission_rate_pct"),
    accepted_range(READMISSION_MART, "readmission_rate_pct", 0, 100),
    not_null(COST_MART, "hospital_id"),
    not_null(COST_MART, "drg_code"),
    unique(PATIENT_MART, "patient_id"),
    not_null(PATIENT_MART, "patient_id"),
    accepted_range(PATIENT_MART, "total_admissions", low=1),
)


def quality_report(read: TableReader, tests: Sequence[Expectation]) -> DataFrame:
    """Return the ``failures`` count per test. Row-level tests on the same table share one scan."""
    results = []
    for table in dict.fromkeys(test.table for test in tests):
        table_tests = [test for test in tests if test.table == table]
        row_test_exprs = {
            test: f"count_if({test.offence})"
            for test in table_tests
            if isinstance(test, _RowExpectation)
        }
        if row_test_exprs:
            results.append(_unpivot_results(read(table), row_test_exprs))
        results += [
            _unpivot_results(test.failures(read), {test: "count(*)"})
            for test in table_tests
            if test not in row_test_exprs
        ]
    return union_all(results).selectExpr("*", "failures = 0 AS passed")


def _unpivot_results(df: DataFrame, count_exprs: dict[Expectation, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{test.table}', '{test.column}', '{test.test}', {count_expr}"
        for test, count_expr in count_exprs.items()
    )
    aliases = "table_name, column_name, test, failures"
    return df.selectExpr(f"stack({len(count_exprs)}, {stack_args}) AS ({aliases})")


def check_row_counts(read: TableReader) -> DataFrame:
    """Compare each stored table's row count with its expected minimum."""
    row_counts = {
        name: read(name).selectExpr(
            "count(*) AS row_count", f"{spec.min_rows}L AS min_rows"
        )
        for name, spec in TABLES.items()
    }
    return union_with_table_name(row_counts).selectExpr(
        "*", "row_count >= min_rows AS passed"
    )


class TooFewRows(RuntimeError):
    """Raised when a stored table has fewer rows than its expected minimum."""


def enforce_row_counts(read: TableReader) -> None:
    """Raise ``TooFewRows`` listing any tables that are below their minimum row count."""
    errors = [
        f"{row.table_name} has {row.row_count} rows and needs {row.min_rows}"
        for row in check_row_counts(read).filter("NOT passed").collect()
    ]
    if errors:
        raise TooFewRows("; ".join(errors))
