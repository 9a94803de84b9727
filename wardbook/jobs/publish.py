"""Publish the staging views and marts from the current state of the stored tables."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import union_with_table_name, union_all
from wardbook.common.scratch import cached
from wardbook.jobs.steps import run_per_table, with_retries
from wardbook.operators import profiling, quality
from wardbook.operators.cleaning import CLEANERS, Staging
from wardbook.operators.marts import STANDARD, MartConfig, Marts
from wardbook.schema import MARTS, PATIENT_MART, READMISSION_MART
from wardbook.sources import catalog
from wardbook.sources.catalog import ANALYTICS, RAW, STAGING
from wardbook.sources.warehouse import Warehouse

LAYERS = (STAGING, ANALYTICS)


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the cleaned tables as temporary views and return them by name."""
    views = Staging(warehouse.read).views()
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def publish_marts(
    warehouse: Warehouse,
    names: Collection[str] = MARTS,
    conventions: MartConfig = STANDARD,
) -> None:
    """Fully rebuild the named marts. None is committed until all have been written."""
    with warehouse.writing():
        marts = Marts(Staging(warehouse.read), conventions)
        versions = warehouse.versions()
        cache_stays = READMISSION_MART in names and PATIENT_MART in names
        with cached(marts.stays) if cache_stays else nullcontext():
            if cache_stays:
                # Adaptive execution may treat a cache as empty while another job is populating it.
                with_retries("scoring the stays", marts.stays.count)
            drafts = run_per_table(
                warehouse.spark,
                "building",
                lambda name: warehouse.mart(name).draft_replace(marts.read(name)),
                names,
            )
        for name, draft in drafts.items():
            mart = warehouse.mart(name)
            mart.commit(draft, built_from=versions, count_once=conventions.count_once)


def publish_catalog(warehouse: Warehouse) -> list[str]:
    """Register the cleaned tables and marts in the catalog and return their qualified names.

    Every session that shares the catalog can then query ``staging.stg_<table>`` and
    ``analytics.<mart>``. Later jobs keep the entries current, so the views reflect each load and
    the marts each rebuild. Marts that have never been built are built first.
    """
    views = {f"{STAGING}.stg_{cleaner.spec.name}": cleaner for cleaner in CLEANERS}
    with warehouse.writing():
        publish_marts(
            warehouse, [name for name in MARTS if not warehouse.mart(name).version]
        )
        catalog.claim(warehouse.spark, warehouse.root)
        warehouse.update_catalog()
        for name, cleaner in views.items():
            query = cleaner.query(f"{RAW}.{cleaner.spec.name}")
            warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return [*views, *(f"{ANALYTICS}.{name}" for name in MARTS)]


def publish_dictionary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the data dictionary for every column of the views and published marts."""
    with warehouse.writing():
        views = publish_views(warehouse)
        marts = {name: warehouse.read(name) for name in MARTS}
        warehouse.dictionary.replace(profiling.describe_columns(views | marts))
        return warehouse.dictionary.read()


def rebuild(
    warehouse: Warehouse,
    layers: Collection[str] = LAYERS,
    conventions: MartConfig = STANDARD,
) -> DataFrame:
    """Publish the given layers without loading. Return row and failed test counts per model."""
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"choose layers from {LAYERS}, not {layers}")
    reports = []
    if STAGING in layers:
        views = publish_views(warehouse)
        reports.append(
            _count_rows(views, STAGING).selectExpr("*", "bigint(NULL) AS failed_tests")
        )
    if ANALYTICS in layers:
        publish_marts(warehouse, conventions=conventions)
        marts = {name: warehouse.read(name) for name in MARTS}
        tests_df = quality.quality_report(marts.get, quality.MART_TESTS)
        failures_df = tests_df.groupBy("table_name").agg(
            F.expr("count_if(NOT passed) AS failed_tests")
        )
        reports.append(_count_rows(marts, ANALYTICS).join(failures_df, "table_name"))
    return union_all(reports).withColumnRenamed("table_name", "model")


def _count_rows(tables: dict[str, DataFrame], layer: str) -> DataFrame:
    exprs = (f"'{layer}' AS layer", "count(*) AS row_count")
    return union_with_table_name(
        {name: df.selectExpr(*exprs) for name, df in tables.items()}
    )
