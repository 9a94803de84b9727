"""Shared helpers for corpus-level jobs: materializing intermediate tables and filtering by key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardbook.common.scratch import materialize
from wardbook.llm.expressions import row_key, text_or_empty

# Maximum number of keys (at most 16 bytes each) to broadcast. Larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_shuffle_cleanup(
    df: DataFrame, folder: str | None = None
) -> DataFrame:
    """Materialize ``df`` and have Spark delete its upstream shuffle files immediately.

    If cleanup were left to garbage collection, shuffle files from every step would accumulate on
    the executors.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose fixed-width ``key`` is in the materialized table ``keys_df``."""
    return df.join(_select_join_keys(keys_df, key), key, "left_semi")


def get_texts_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return ``key`` and ``text`` for rows whose ``row_key`` matches a ``key`` in ``keys_df``."""
    texts = docs.select(row_key(docs).alias("key"), text_or_empty(docs).alias("text"))
    return filter_by_keys(texts, keys_df, "key")


def exclude_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``row_key`` matches no ``key`` in ``keys_df``."""
    keys = _select_join_keys(keys_df, "key")
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def _select_join_keys(keys_df: DataFrame, key: str) -> DataFrame:
    keys = keys_df.select(key)
    return keys.hint("broadcast") if keys.count() <= MAX_BROADCAST_KEYS else keys
