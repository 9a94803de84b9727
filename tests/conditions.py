"""Helpers for exercising large-table code paths with small test tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from wardbook.analyses import comorbidity, transfers
from wardbook.common import as_of, graph
from wardbook.operators import cleaning


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore the originals on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: disable automatic broadcast joins and split hot keys."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with settings(spark, large_table_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(cleaning, "MAX_PATIENT_STAYS", 20)
        patch.setattr(cleaning, "MAX_STATE_HOSPITALS", 2)
        patch.setattr(comorbidity, "TILE_CODES", 3)
        patch.setattr(transfers, "MAX_DIRECT_SIDE", 1)
        patch.setattr(transfers, "STAYS_PER_PIECE", 4)
        patch.setattr(as_of, "LANE_ROWS", 30)
        patch.setattr(graph, "BATCHES_AT_ONCE", 1)
        yield
