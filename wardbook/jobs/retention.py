"""Find stale copies of patient data left behind by loads, rebuilds and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardbook.common.files import Files
from wardbook.common.frames import create_small_df
from wardbook.schema import LONG, TEXT, struct
from wardbook.sources import csv_files
from wardbook.sources.warehouse import Warehouse


def superseded_copies(
    warehouse: Warehouse, export_paths: Sequence[str] = ()
) -> DataFrame:
    """Return the ``object_name``, ``folder`` and ``bytes`` of each copy no current reader needs.

    Covers old versions and failed writes of both the warehouse tables and ``export_paths``.
    Adopted files are never listed. Rows replaced by an upsert are only covered once their table
    has been compacted. Deletion is left to the storage system's retention tools.
    """
    spark = warehouse.spark
    # Hold the lease so a running job's uncommitted files aren't mistaken for failed writes.
    with warehouse.writing():
        folders_by_object = {
            name: table.unused_folders() for name, table in warehouse.tables().items()
        }
    folders_by_object |= {
        path: csv_files.list_superseded_exports(spark, path) for path in export_paths
    }
    rows = [
        (name, folder, Files(spark, folder).size(folder))
        for name, folders in folders_by_object.items()
        for folder in folders
    ]
    return create_small_df(
        spark, rows, struct(object_name=TEXT, folder=TEXT, bytes=LONG)
    )
