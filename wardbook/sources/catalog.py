"""Stable catalog names for tables whose files change with every commit.

Each active folder is registered as an external table, and a view under the public name combines
them. Replacing that view switches all sessions to the next version at once. Dropping an external
table does not delete its files.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession

from wardbook.common.files import Files
from wardbook.sources.table import Part, Table

RAW = "raw"
STAGING = "staging"
ANALYTICS = "analytics"
FOLDERS = "wardbook_folders"

_ROOT_PROPERTY = "wardbook.root"


def claim(spark: SparkSession, root: str) -> None:
    """Create any missing namespaces and associate the catalog with the warehouse at ``root``."""
    root = Files(spark, root).absolute(root)
    for namespace in (RAW, STAGING, ANALYTICS, FOLDERS):
        # Dropping a namespace deletes its location, so that folder must never hold table data.
        location = f"{root}/catalog/{namespace}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location!r}")
    spark.sql(
        f"ALTER NAMESPACE {FOLDERS} SET PROPERTIES ({_ROOT_PROPERTY!r} = {root!r})"
    )


def is_warehouse_registered(spark: SparkSession, root: str) -> bool:
    """Return whether the warehouse at ``root`` is registered in the session's catalog."""
    if not spark.catalog.databaseExists(FOLDERS):
        return False
    metadata = dict(spark.sql(f"DESCRIBE NAMESPACE EXTENDED {FOLDERS}").collect())
    return (
        f"({_ROOT_PROPERTY},{Files(spark, root).absolute(root)})"
        in metadata["Properties"]
    )


def register_tables(spark: SparkSession, tables: Mapping[str, Table]) -> None:
    """Expose the current version of each table as a view under its qualified name."""
    registered = {
        row.tableName for row in spark.sql(f"SHOW TABLES IN {FOLDERS}").collect()
    }
    for name, table in tables.items():
        prefix, referenced = f"{name.replace('.', '_')}__", set()

        def register_part(part: Part) -> str:
            external_table = prefix + sha256(part.folder.encode()).hexdigest()[:16]
            referenced.add(external_table)
            if external_table not in registered:
                spark.sql(f"CREATE TABLE {FOLDERS}.{external_table} {part.definition}")
            if part.partitioned:
                spark.catalog.recoverPartitions(f"{FOLDERS}.{external_table}")
            return f"{FOLDERS}.{external_table}"

        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {table.as_sql(register_part)}")
        for external_table in registered - referenced:
            if external_table.startswith(prefix):
                spark.sql(f"DROP TABLE IF EXISTS {FOLDERS}.{external_table}")
