"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.files import Files, OwnedPath

# For data that is mostly random IDs, which compress poorly with Parquet's default codec.
DENSE_CODEC = "zstd"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _create_temp_folder(spark: SparkSession, purpose: str) -> OwnedPath:
    base_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return Files(spark, base_dir).temporary_folder(base_dir, f"wardbook-{purpose}")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that all executors can access, deleted when the application exits."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the ``with`` block exits."""
    folder = _create_temp_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(
    rows: DataFrame, folder: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet, by default in a scratch folder, and read them back.

    The copy survives executor loss and truncates the lineage. It also has accurate size statistics,
    so Spark broadcasts it only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{folder or scratch_folder(spark, 'step')}/{uuid4().hex}"
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the ``with`` block exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
