"""A read-only folder with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.joins import semi_join
from wardbook.schema import TABLES

# The declared schema of each stored table and feed.
SCHEMAS = {
    **{spec.name: spec.schema for spec in TABLES.values()},
    **{spec.feed: spec.feed_schema for spec in TABLES.values()},
}


@dataclass(frozen=True)
class TableFolder:
    """Reader for stored tables, feeds and logs exported by an external system."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if available to avoid a schema inference job."""
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a stored table whose key is in ``keys``."""
        return semi_join(self.read(name), keys, TABLES[name].key)
