"""Run job steps, retrying on transient failures."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wardbook.common.concurrency import run_concurrently

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRIES = 2
PAUSE_SECONDS = 1.0


def with_retries(description: str, step: Callable[[], Result]) -> Result:
    """Run ``step``, retrying up to ``RETRIES`` times on Spark or storage errors.

    The step must be safe to retry, e.g. one that only writes uncommitted files.
    """
    for attempt in range(1, RETRIES + 1):
        try:
            return step()
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.warning(
                "%s failed on attempt %d and is tried again: %s",
                description,
                attempt,
                error,
            )
            time.sleep(PAUSE_SECONDS * attempt)
    return step()


def run_per_table(
    spark: SparkSession,
    doing: str,
    step: Callable[[str], Result],
    tables: Iterable[str],
) -> dict[str, Result]:
    """Run ``step`` for all ``tables`` concurrently, retrying each table independently."""
    return run_concurrently(
        spark, lambda name: with_retries(f"{doing} {name}", partial(step, name)), tables
    )
