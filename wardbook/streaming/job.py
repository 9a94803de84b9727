"""Base class for streaming jobs, providing per-job table storage and exactly-once commits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardbook.common.concurrency import run_concurrently
from wardbook.sources.table import Manifest, Table
from wardbook.sources.warehouse import StoredTables


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available files, then stop. Use ``writer.start()`` to keep the query running."""
    writer.trigger(availableNow=True).start().awaitTermination()


class Change(NamedTuple):
    """Rows to upsert, or to append if the table has no key.

    ``remove`` is the SQL delete condition for the upsert.
    """

    table: Table
    rows: DataFrame
    remove: str = "false"


class StreamJob(ABC):
    """A streaming job that initializes from the ``stored`` tables and writes its own to ``folder``.

    Restarting with the same folder resumes from the checkpoint. After a failure, Spark retries the
    last micro-batch. Each table commits the batch ID atomically with its rows, so a retry only
    writes to the tables that have not yet committed that batch.
    """

    # Required columns for each input table or feed.
    INPUTS: ClassVar[Mapping[str, Sequence[str]]]
    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, stored: StoredTables, folder: str):
        self.spark: SparkSession = stored.spark
        self.folder = folder

    def follow(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting it. Takes one stream per entry in ``INPUTS``."""
        return (
            self._transform(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .outputMode(self.OUTPUT_MODE)
            .foreachBatch(self._apply)
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @abstractmethod
    def _transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of ``_transform`` output."""

    def _table(
        self, name: str, key: Sequence[str], schema: StructType, **options
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", key, schema, **options)

    def _commit(self, batch_id: int, *changes: Change) -> bool:
        """Stage the changes concurrently, then commit them in order.

        Return False if every table had already committed this batch.
        """
        pending = {
            c.table: c for c in changes if c.table.notes.get("batch", -1) < batch_id
        }

        def stage_change(table: Table) -> Manifest:
            _, df, delete_condition = pending[table]
            return (
                table.draft_upsert(df, delete_condition)
                if table.key
                else table.draft_append(df)
            )

        for table, manifest in run_concurrently(
            self.spark, stage_change, pending
        ).items():
            table.commit(manifest, batch=batch_id)
        return bool(pending)
