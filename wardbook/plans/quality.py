"""Data quality checks on the feeds, stored tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.frames import union_with_table_name, union_all
from wardbook.functions import cells
from wardbook.operators import checks, quality, reconciliation, upsert
from wardbook.plans.query import get_marts, query, get_staging
from wardbook.schema import PATIENTS, TABLES
from wardbook.sources.folder import TableFolder
from wardbook.sources.warehouse import open_tables


def _find_cell_violations(folder: TableFolder, rule: checks.Rule) -> DataFrame:
    violations = {
        name: checks.find_cell_violations(folder.read(spec.feed), spec, [rule])
        for name, spec in TABLES.items()
    }
    return union_with_table_name(violations).distinct()


@query
def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that are too long, malformed or too large for their column."""
    return _find_cell_violations(TableFolder(spark, data_dir), cells.misfit)


@query
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank feed values in required columns."""
    return _find_cell_violations(TableFolder(spark, data_dir), cells.missing).drop(
        "problem", "value"
    )


@query
def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient feed rows with an invalid age or gender code."""
    feed_df = TableFolder(spark, data_dir).read(PATIENTS.feed)
    return checks.find_cell_violations(feed_df, PATIENTS, [cells.disallowed]).distinct()


@query
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows whose patient, hospital or admission is not stored or delivered in time."""
    read = TableFolder(spark, data_dir).read
    violations = {}
    for name, spec in TABLES.items():
        if parent_keys := checks.get_parent_keys(spec, stored=read, feeds=read):
            feed_df = read(spec.feed)
            orphan_dfs = (
                checks.find_unknown_references(feed_df, f, parent_keys[f.parent])
                for f in spec.references
            )
            violations[name] = union_all(orphan_dfs)
    return union_with_table_name(violations).drop("problem").distinct()


@query
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys within a batch and report whether their rows conflict."""
    read = TableFolder(spark, data_dir).read
    return union_with_table_name(
        {
            name: checks.find_duplicate_keys(read(s.feed), s)
            for name, s in TABLES.items()
        }
    )


@query
def feed_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by counting the keys the feeds would insert, update or leave unchanged."""
    read = TableFolder(spark, data_dir).read
    return union_with_table_name(
        {
            name: upsert.count_changes(read(s.feed), read(name), s)
            for name, s in TABLES.items()
        }
    )


@query
def row_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored table's row count against its minimum."""
    return quality.check_row_counts(open_tables(spark, data_dir).read)


@query
def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the thirteen data quality tests on the stored tables."""
    return quality.quality_report(
        open_tables(spark, data_dir).read, quality.SOURCE_TESTS
    )


@query
def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the load constraints on stored tables, which may have been populated externally."""
    return quality.quality_report(
        open_tables(spark, data_dir).read, quality.CONSTRAINT_TESTS
    )


@query
def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight data quality tests on the marts."""
    return quality.quality_report(get_marts(spark, data_dir).read, quality.MART_TESTS)


@query
def staging_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that cleaning drops or orphans, by reason."""
    return reconciliation.staging_losses(open_tables(spark, data_dir).read)


@query
def duplicate_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with multiple same-day admissions: duplicate registrations or transfers."""
    return reconciliation.find_duplicate_stays(get_staging(spark, data_dir).admissions)
