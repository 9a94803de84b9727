"""Warehouse layout: raw tables, data marts and the run log under a single root directory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

from wardbook import schema
from wardbook.common.concurrency import run_concurrently
from wardbook.common.files import Files
from wardbook.schema import (
    DATE,
    MARTS,
    PATIENT_HISTORY,
    RUN_LOG,
    RUN_LOG_SCHEMA,
    TABLES,
    struct,
)
from wardbook.sources import catalog
from wardbook.sources.folder import TableFolder
from wardbook.sources.lock import exclusive
from wardbook.sources.table import Table

# Most reports filter on one year, so partitioning by year enables partition pruning.
# The patient mart is keyed instead because it is updated per patient.
_MART_LAYOUTS = {
    schema.READMISSION_MART: {"partition_by": "admit_year", "few_partitions": True},
    schema.COST_MART: {"partition_by": "year", "few_partitions": True},
    schema.PATIENT_MART: {"key": ["patient_id"], "null_keys": True},
}


class Warehouse:
    """Access to the tables under ``root``: ``raw/``, ``analytics/`` (marts) and ``quarantine/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}
        self._writer: int | None = None

    def stored(self, name: str) -> Table:
        """Return a raw table. ``first_batch_date`` is null for rows not inserted by a load."""
        spec = TABLES[name]
        table_schema = struct(spec.schema, first_batch_date=DATE)
        return self._table(f"raw/{name}", key=[spec.key], schema=table_schema)

    def mart(self, name: str) -> Table:
        """Return a published data mart."""
        return self._table(f"analytics/{name}", **_MART_LAYOUTS[name])

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for records rejected while loading the named table."""
        return self._table(f"quarantine/{name}", key=["batch_date", "line_id"])

    @property
    def run_log(self) -> Table:
        """The audit trail of load attempts."""
        return self._table(f"raw/{RUN_LOG}", schema=RUN_LOG_SCHEMA)

    @property
    def patient_history(self) -> Table:
        """The SCD Type 2 patient history. Current records have a null ``valid_to``."""
        key = ["patient_id", "valid_to"]
        return self._table(
            "history/patients", key=key, schema=PATIENT_HISTORY, null_keys=True
        )

    @property
    def dictionary(self) -> Table:
        """The data dictionary describing every published column."""
        return self._table("analytics/data_dictionary")

    def tables(self) -> dict[str, Table]:
        """Return all warehouse tables by name, including those not yet written."""
        return {
            **{name: self.stored(name) for name in TABLES},
            **{name: self.mart(name) for name in MARTS},
            **{f"{name}_quarantine": self.quarantine(name) for name in TABLES},
            RUN_LOG: self.run_log,
            "patient_history": self.patient_history,
            "data_dictionary": self.dictionary,
        }

    def read(self, name: str) -> DataFrame:
        """Read a raw table, a mart or the run log by name."""
        if name in TABLES:
            return self.stored(name).read().drop("first_batch_date")
        if name in MARTS:
            return self.mart(name).read()
        if name == RUN_LOG:
            return self.run_log.read()
        raise KeyError(f"the warehouse has no table {name!r}")

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a raw table whose key appears in ``keys_df``."""
        return self.stored(name).lookup(keys_df).drop("first_batch_date")

    def versions(self) -> dict[str, int]:
        """Return the current version of each raw table. Marts record these as their lineage."""
        return {name: self.stored(name).version for name in TABLES}

    def current_marts(self) -> dict[str, DataFrame]:
        """Return the marts built from the current table versions with the default options."""
        expected = {"built_from": self.versions(), "count_once": False}
        return {
            name: self.read(name) for name in MARTS if self.mart(name).notes == expected
        }

    def adopt(self, folder: TableFolder, names: Iterable[str] = TABLES) -> None:
        """Initialize tables from another system's exports without copying the data."""

        def adopt_table(name: str) -> None:
            table = self.run_log if name == RUN_LOG else self.stored(name)
            table.adopt(folder.path(name))

        run_concurrently(self.spark, adopt_table, names)

    def compact(self) -> None:
        """Rewrite the raw tables as bucketed tables to avoid shuffling them in later loads."""
        with self.writing():
            run_concurrently(
                self.spark, lambda name: self.stored(name).compact(), TABLES
            )

    def update_catalog(self) -> None:
        """Point catalog entries at the current table versions if this warehouse is registered."""
        if catalog.is_warehouse_registered(self.spark, self.root):
            raw_tables = {f"{catalog.RAW}.{name}": self.stored(name) for name in TABLES}
            marts = {f"{catalog.ANALYTICS}.{name}": self.mart(name) for name in MARTS}
            built_marts = {name: mart for name, mart in marts.items() if mart.version}
            catalog.register_tables(self.spark, raw_tables | built_marts)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive write lock and update the catalog on exit.

        The lock is reentrant, so a job holding it can call another job on the same thread.
        """
        if self._writer == get_ident():
            yield
            return
        with exclusive(self.spark, f"{self.root}/lease"):
            self._writer = get_ident()
            try:
                yield
            finally:
                self._writer = None
                self.update_catalog()

    def _table(self, path: str, **options) -> Table:
        if path not in self._tables:
            self._tables[path] = Table(self.spark, f"{self.root}/{path}", **options)
        return self._tables[path]


# Sources that raw tables can be read from.
StoredTables = Warehouse | TableFolder


def open_tables(spark: SparkSession, root: str) -> StoredTables:
    """Open ``root`` as a warehouse if it contains one, otherwise as a folder of exported tables."""
    is_warehouse = Files(spark, root).exists(f"{root}/raw")
    return Warehouse(spark, root) if is_warehouse else TableFolder(spark, root)
