"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE and no atomic overwrite, so each write goes to a new folder and becomes
visible only once a single-line manifest references it::

    <root>/data/<id>/part-*.parquet
    <root>/commits/0000000007.json

Upserts are merge-on-read: only changed rows are written, and readers merge them with the base data.
Both are bucketed the same way, so the merge needs no shuffle. Files are never overwritten or
deleted, so failed writes are invisible and running queries keep their snapshot. Only one writer
may run at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.common import buckets
from wardbook.common.files import Files
from wardbook.common.frames import create_small_df, union_all
from wardbook.common.joins import select_join_keys
from wardbook.common.scratch import DENSE_CODEC, materialize
from wardbook.common.sizing import estimated_bytes, is_broadcastable
from wardbook.schema import BOOLEAN, LONG, TEXT, struct

# Numerous or large change sets slow down reads. They are compacted into the base once they reach
# a given fraction of its size. Below that, reaching the count limit merges them into one.
MAX_CHANGE_SETS = 16
MAX_CHANGED_BYTES = 2**30
MAX_CHANGED_SHARE = 0.1

# A join sorts a whole bucket in one task, where its rows take over ten times their size on disk.
BUCKET_BYTES = 64 * 2**20

# Sorting a bucket above this size may spill, so readers use a hash join on the changed keys. The
# hash table can't spill, so it is only used up to this many keys per bucket.
MAX_SORTED_BUCKET_BYTES = 8 * 2**20
MAX_HASHED_BUCKET_KEYS = 1_000_000

# Staged or changed rows use a bucketed scan (one task per bucket) only up to this bucket size.
MAX_STAGED_BUCKET_ROWS = 2_000_000

# A table without a key compacts its most recent folders once it has this many.
MAX_APPENDED_FOLDERS = 16

# Surrogate for a nullable key, since Spark doesn't use bucketing for null-safe joins.
_STORAGE_KEY = "_key"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``notes`` let a job commit its progress with its data.

    ``changes_in_buckets`` is the change sets' total row count, if they are bucketed like the base.
    """

    version: int = 0
    schema: dict | None = None
    base: list[str] = field(default_factory=list)
    buckets: int | None = None
    changes: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    changes_in_buckets: int | None = None


class Part(NamedTuple):
    """A data folder and the DDL that follows the table name when registering it in a catalog."""

    folder: str
    definition: str
    partitioned: bool = False


class Table:
    """A table stored under ``root``, with ``key`` as the merge key for upserts.

    With a declared ``schema``, the table reads as empty before the first write. ``null_keys``
    enables null-safe key matching. Set ``few_partitions`` to write without a shuffle when
    ``partition_by`` has low enough cardinality for every task to write a file per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        *,
        null_keys: bool = False,
        partition_by: str | None = None,
        few_partitions: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self._declared = schema
        self._null_keys = null_keys
        self._match = [_STORAGE_KEY] if null_keys else self.key
        self._partition_by = partition_by
        self._few_partitions = few_partitions
        self._files = Files(spark, root)
        self._manifests = {0: Manifest()}

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        cached_version = max(self._manifests)
        if not self._files.exists(self._manifest_path(cached_version + 1)):
            return cached_version
        return int(self._files.names(f"{self.root}/commits")[-1].removesuffix(".json"))

    @property
    def notes(self) -> dict:
        """Commit metadata recorded by jobs. Later values overwrite earlier ones for a key."""
        return self._manifest().notes

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        manifest = self._manifest(version)
        changes = self._changes(manifest) if manifest.changes else None
        base = self._base(manifest)
        hash_join = (
            _changes_fit_buckets(manifest, MAX_HASHED_BUCKET_KEYS)
            and estimated_bytes(base) > manifest.buckets * MAX_SORTED_BUCKET_BYTES
        )
        return self._overlaid(manifest, base, changes, hash_join)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, reading only their buckets and not shuffling them."""
        manifest = self._in_buckets(self._manifest(version))
        return self._overlaid(manifest, *self._narrowed(manifest, keys))

    def all_versions(self, keys: DataFrame) -> DataFrame:
        """Return candidate rows to join to ``keys``, possibly including stale and unmatched rows.

        Cheaper than ``lookup``. If the keys are too large to broadcast, a bucketed table uses them
        only for bucket pruning, which avoids a shuffle.
        """
        manifest = self._manifest()
        if manifest.buckets and not is_broadcastable(join_keys := self._matching(keys)):
            base = self._base(
                manifest, buckets.get_bucket_ids(join_keys, manifest.buckets)
            )
            changes = self._changes(manifest) if manifest.changes else None
        else:
            base, changes = self._narrowed(manifest, keys)
        dfs = (df for df in (base, changes) if df is not None)
        return union_all(df.selectExpr(*self._schema(manifest).names) for df in dfs)

    def as_sql(self, register: Callable[[Part], str]) -> str:
        """Build a SQL query equivalent to ``read`` for the current version.

        ``register`` adds a folder to the catalog and returns its table name.
        """
        manifest = self._manifest()
        schema = self._schema(manifest)
        columns = ", ".join(schema.names)
        key_cols = ", ".join(self._match)

        def build_union_sql(parts: Sequence[Part], has_join_key: bool) -> str:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
            )
            query = " UNION ALL ".join(
                f"SELECT * FROM {register(part)}" for part in parts
            )
            query = query or f"SELECT {', '.join(nulls)} WHERE false"
            return (
                query
                if has_join_key
                else f"SELECT *, {self._storage_key} FROM ({query})"
            )

        base = build_union_sql(
            self._base_parts(manifest), bool(manifest.buckets) or not self._null_keys
        )
        if not manifest.changes:
            return f"SELECT {columns} FROM ({base})"
        parts = [
            self._part(path, _change_set_schema(schema)) for path in manifest.changes
        ]
        changes = build_union_sql(parts, not self._null_keys)
        rank = f"row_number() OVER (PARTITION BY {key_cols} ORDER BY _version DESC) AS _age"
        return (
            f"SELECT {columns} FROM ({base}) ANTI JOIN ({changes}) USING ({key_cols}) UNION ALL"
            f" SELECT {columns} FROM (SELECT *, {rank} FROM ({changes})) WHERE _age = 1 AND _kept"
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows of every upsert after ``version``. The result may contain duplicates."""
        manifests = [self._manifest(v) for v in range(version + 1, self.version + 1)]
        paths = sorted({path for manifest in manifests for path in manifest.changes})
        changes = self._change_rows(self._manifest(), paths)
        return changes.filter(f"_version > {version}").drop("_version", "_kept")

    def adopt(self, path: str) -> None:
        """Initialize the table from existing Parquet files without copying or modifying them."""
        if self.version:
            raise FileExistsError(f"{self.root} already holds a table")
        schema = self._declared or self.spark.read.parquet(path).schema
        self.commit(
            self._draft(schema=schema.jsonValue(), base=[self._files.absolute(path)])
        )

    def stage(self, df: DataFrame, folder: str) -> DataFrame:
        """Materialize ``df`` in ``folder``, bucketed like the table, and return the staged copy.

        The copy can then be grouped by key and joined to stored rows without a shuffle. If a hot
        key or a very large delivery makes a bucket too large, a non-bucketed scan is used instead.
        """
        num_buckets = self._manifest().buckets
        if (
            not num_buckets
            or num_buckets > buckets.MAX_OPEN_FILES
            or is_broadcastable(df)
        ):
            return materialize(df, folder, DENSE_CODEC)
        path = Files(self.spark, folder).absolute(f"{folder}/{uuid4().hex}")
        buckets.write(df, path, self.key, num_buckets)
        staged_df = self._scan([path], df.schema)
        if (
            buckets.max_bucket_size(staged_df.select(*self.key), num_buckets)
            > MAX_STAGED_BUCKET_ROWS
        ):
            return staged_df
        part = self._part(path, df.schema, buckets.bucket_clause(self.key, num_buckets))
        return buckets.read(self.spark, part.definition)

    def draft_replace(self, df: DataFrame) -> Manifest:
        """Write ``df`` as a full overwrite. Like any draft, it is visible only after ``commit``."""
        path = self._write(self._conformed(df))
        return self._draft(
            df, base=[path], buckets=None, changes=[], changes_in_buckets=None
        )

    def draft_append(self, df: DataFrame) -> Manifest:
        """Write ``df`` as an uncommitted append to a table that has no key."""
        return self._draft(
            df, base=[*self._fewer_folders(), self._write(self._conformed(df))]
        )

    def draft_upsert(self, df: DataFrame, remove: str = "false") -> Manifest:
        """Write ``df``, which must have one row per key, as an uncommitted upsert.

        Keys whose rows match the SQL condition ``remove`` are deleted instead.
        """
        self.tidy()
        metadata_exprs = (
            f"{self.version + 1}L AS _version",
            f"NOT ({remove}) AS _kept",
        )
        return self._with_change_set(
            self._draft(df), self._conformed(df, *metadata_exprs)
        )

    def commit(self, draft: Manifest | None = None, **notes) -> None:
        """Publish a draft with ``notes``. Fails if another commit was made since it was drafted."""
        draft = draft or self._draft()
        manifest = replace(draft, notes=draft.notes | notes)
        self._files.publish(
            self._manifest_path(manifest.version), json.dumps(asdict(manifest))
        )
        self._manifests[manifest.version] = manifest

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df`` and commit; see ``draft_replace``."""
        self.commit(self.draft_replace(df), **notes)

    def upsert(self, df: DataFrame, remove: str = "false", **notes) -> None:
        """Upsert ``df`` and commit; see ``draft_upsert``."""
        self.commit(self.draft_upsert(df, remove), **notes)

    def compact(self) -> None:
        """Rewrite the table bucketed by key, so that later upserts shuffle only the changes."""
        df, path = self.read(), f"data/{uuid4().hex}"
        num_buckets = (
            estimated_bytes(df) // BUCKET_BYTES
            + self.spark.sparkContext.defaultParallelism
        )
        buckets.write(self._keyed(df), self._located(path), self._match, num_buckets)
        self.commit(
            self._draft(
                base=[path], buckets=num_buckets, changes=[], changes_in_buckets=0
            )
        )

    def tidy(self) -> None:
        """Prepare for upserts by bucketing a large table or compacting accumulated change sets."""
        manifest = self._manifest()
        if (
            manifest.base
            and not manifest.buckets
            and not is_broadcastable(self._base(manifest))
        ):
            self.compact()
        elif manifest.changes:
            self._limit_change_sets(manifest)

    def unused_folders(self) -> list[str]:
        """List folders from old versions and failed writes, for a retention policy to expire."""
        manifest = self._manifest()
        data_paths = (f"data/{name}" for name in self._files.names(f"{self.root}/data"))
        referenced_paths = {*manifest.base, *manifest.changes}
        return [
            f"{self.root}/{path}" for path in data_paths if path not in referenced_paths
        ]

    def _limit_change_sets(self, manifest: Manifest) -> None:
        changes = self._changes(manifest)
        size = estimated_bytes(changes)
        at_count_limit = len(manifest.changes) >= MAX_CHANGE_SETS
        if not at_count_limit and size <= MAX_CHANGED_BYTES:
            return
        if size >= MAX_CHANGED_SHARE * estimated_bytes(self._base(manifest)):
            self.compact()
        elif at_count_limit:
            draft = self._draft(
                changes=[], changes_in_buckets=0 if manifest.buckets else None
            )
            self.commit(self._with_change_set(draft, self._newest(changes)))

    def _with_change_set(self, draft: Manifest, df: DataFrame) -> Manifest:
        if draft.changes_in_buckets is None:
            return replace(draft, changes=[*draft.changes, self._write(df)])
        path = f"data/{uuid4().hex}"
        buckets.write(self._keyed(df), self._located(path), self._match, draft.buckets)
        row_count = draft.changes_in_buckets + self._change_rows(draft, [path]).count()
        return replace(
            draft, changes=[*draft.changes, path], changes_in_buckets=row_count
        )

    def _fewer_folders(self) -> list[str]:
        """Return the appended folders, compacting the most recent into one if there are too many.

        Compaction starts at the first folder no larger than all later ones combined, so each row
        is rewritten O(log n) times. If there is no such folder, the last two are merged.
        """
        manifest = self._manifest()
        if len(manifest.base) < MAX_APPENDED_FOLDERS:
            return manifest.base
        sizes = [self._files.size(self._located(path)) for path in manifest.base]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        merged_df = self._scan(manifest.base[start:], self._schema(manifest))
        return [*manifest.base[:start], self._write(merged_df.hint("rebalance"))]

    def _manifest(self, version: int | None = None) -> Manifest:
        version = self.version if version is None else version
        if version not in self._manifests:
            manifest_json = "".join(self._files.lines(self._manifest_path(version)))
            self._manifests[version] = Manifest(**json.loads(manifest_json))
        return self._manifests[version]

    def _in_buckets(self, manifest: Manifest) -> Manifest:
        """Return the compacted version of the same data if there is one, otherwise ``manifest``."""
        for version in range(manifest.version, self.version + 1):
            candidate = self._manifest(version)
            if candidate.buckets:
                return candidate
            if (candidate.base, candidate.changes) != (manifest.base, manifest.changes):
                break
        return manifest

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010}.json"

    def _draft(self, df: DataFrame | None = None, **overrides) -> Manifest:
        if df is not None:
            overrides["schema"] = (self._declared or df.schema).jsonValue()
        current = self._manifest()
        return replace(current, version=current.version + 1, **overrides)

    def _schema(self, manifest: Manifest) -> StructType:
        if not self._declared and not manifest.schema:
            raise FileNotFoundError(f"nothing has been written to {self.root} yet")
        return self._declared or StructType.fromJson(manifest.schema)

    @property
    def _storage_key(self) -> str:
        return f"to_json(struct({', '.join(self.key)})) AS {_STORAGE_KEY}"

    def _keyed(self, df: DataFrame) -> DataFrame:
        needs_storage_key = self._null_keys and _STORAGE_KEY not in df.columns
        return df.selectExpr("*", self._storage_key) if needs_storage_key else df

    def _matching(self, keys: DataFrame) -> DataFrame:
        return self._keyed(keys.selectExpr(*self.key)).selectExpr(*self._match)

    def _overlaid(
        self,
        manifest: Manifest,
        base: DataFrame,
        changes: DataFrame | None,
        hash_join: bool = False,
    ) -> DataFrame:
        columns = self._schema(manifest).names
        if changes is None:
            return base.drop(_STORAGE_KEY) if self._null_keys else base
        changed_keys = self._keyed(changes).selectExpr(*self._match)
        if hash_join and not is_broadcastable(changed_keys):
            changed_keys = changed_keys.hint("shuffle_hash")
        unchanged_df = self._keyed(base).join(changed_keys, self._match, "left_anti")
        latest_df = changes if len(manifest.changes) == 1 else self._newest(changes)
        # Spark preserves bucketing through a union only if the columns have no table qualifier.
        unchanged_df = unchanged_df.selectExpr(*columns).toDF(*columns)
        return unchanged_df.union(latest_df.filter("_kept").selectExpr(*columns))

    def _narrowed(
        self, manifest: Manifest, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the base and the change sets (if any), each filtered to ``keys``."""
        keys = self._matching(keys)
        bucket_ids = (
            buckets.get_bucket_ids(keys, manifest.buckets) if manifest.buckets else None
        )
        join_keys = select_join_keys(keys, *self._match)
        if manifest.buckets and not is_broadcastable(keys):
            # Match the bucket count, or Spark shuffles the table if the keys have more partitions.
            join_keys = join_keys.repartition(manifest.buckets, *self._match)
        base = self._keyed(self._base(manifest, bucket_ids)).join(
            join_keys, self._match, "left_semi"
        )
        if not manifest.changes:
            return base, None
        return base, self._keyed(self._changes(manifest)).join(
            join_keys, self._match, "left_semi"
        )

    def _base(
        self, manifest: Manifest, bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        if not manifest.buckets:
            return self._scan(manifest.base, self._schema(manifest))
        return buckets.read(
            self.spark, self._base_parts(manifest)[0].definition, bucket_ids
        )

    def _base_parts(self, manifest: Manifest) -> list[Part]:
        layout = (
            buckets.bucket_clause(self._match, manifest.buckets)
            if manifest.buckets
            else ""
        )
        return [
            self._part(path, self._base_schema(manifest), layout)
            for path in manifest.base
        ]

    def _base_schema(self, manifest: Manifest) -> StructType:
        has_storage_key = manifest.buckets and self._null_keys
        return struct(
            self._schema(manifest), **{_STORAGE_KEY: TEXT} if has_storage_key else {}
        )

    def _part(self, path: str, schema: StructType, layout: str = "") -> Part:
        folder = self._located(path)
        layout = (
            f"PARTITIONED BY ({self._partition_by})" if self._partition_by else layout
        )
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        definition = f"({columns}) USING parquet LOCATION {folder!r} {layout}"
        return Part(folder, definition, bool(self._partition_by))

    def _changes(self, manifest: Manifest) -> DataFrame:
        """Read all change sets, using a bucketed scan unless they have too many or too few rows."""
        fits_buckets = _changes_fit_buckets(manifest, MAX_STAGED_BUCKET_ROWS)
        if not fits_buckets or manifest.changes_in_buckets < manifest.buckets:
            return self._change_rows(manifest, manifest.changes)
        # A glob exposes the folders as one table, so each task reads its bucket from all of them.
        names = ",".join(path.removeprefix("data/") for path in manifest.changes)
        layout = buckets.bucket_clause(self._match, manifest.buckets)
        part = self._part(
            f"data/{{{names}}}", _change_set_schema(self._base_schema(manifest)), layout
        )
        return buckets.read(self.spark, part.definition)

    def _change_rows(self, manifest: Manifest, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths, _change_set_schema(self._schema(manifest)))

    def _newest(self, changes: DataFrame) -> DataFrame:
        key_cols = self._match if _STORAGE_KEY in changes.columns else self.key
        window = Window.partitionBy(*key_cols).orderBy(F.desc("_version"))
        ranked_df = changes.withColumn("_age", F.row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age")

    def _located(self, path: str) -> str:
        return (
            self._files.absolute(f"{self.root}/{path}")
            if path.startswith("data/")
            else path
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if not self._partition_by:
            return reader.parquet(*map(self._located, paths))
        # Partition discovery handles one root folder at a time and puts the partition column last.
        dfs = (reader.parquet(self._located(path)) for path in paths)
        return union_all(dfs).selectExpr(*schema.names)

    def _conformed(self, df: DataFrame, *metadata_exprs: str) -> DataFrame:
        """Cast ``df`` to the declared schema, if any, and append ``metadata_exprs`` as columns."""
        if not self._declared:
            return df.selectExpr("*", *metadata_exprs)
        types = {
            column.name: column.dataType.simpleString() for column in self._declared
        }
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        return df.selectExpr(*cast_exprs, *metadata_exprs)

    def _write(self, df: DataFrame) -> str:
        path = f"data/{uuid4().hex}"
        if self._partition_by and not self._few_partitions:
            # Rebalance to avoid every task writing a file to every partition.
            df = df.hint("rebalance", self._partition_by)
        folder = self._located(path)
        df.write.parquet(
            folder, partitionBy=self._partition_by, compression=DENSE_CODEC
        )
        return path


def _changes_fit_buckets(manifest: Manifest, max_rows: int) -> bool:
    """Return whether the change sets are bucketed and average at most ``max_rows`` per bucket."""
    row_count = manifest.changes_in_buckets
    return row_count is not None and row_count <= manifest.buckets * max_rows


def _change_set_schema(schema: StructType) -> StructType:
    """Return ``schema`` extended with the change set metadata columns."""
    return struct(schema, _version=LONG, _kept=BOOLEAN)
