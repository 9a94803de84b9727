"""Measure shuffle row counts using a dedicated Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


def count_shuffled_rows[Result](
    spark: SparkSession, log_dir: Path, action: Callable[[], Result]
) -> tuple[int, Result]:
    """Run ``action`` and return its shuffle row count and result, logging events to ``log_dir``."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        result = action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / log_name, encoding="utf-8") as events:
        task_metrics = filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        )
        num_shuffled = sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )
    return num_shuffled, result
