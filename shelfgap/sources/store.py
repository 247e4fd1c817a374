"""Versioned Parquet tables with atomic commits.

Each write is staged in a new hidden folder and committed by a small version file that references it. A published
version is then moved to the table path, where any Parquet reader sees exactly that version's rows:

    fact_fx/part-*.parquet                          the published version
    _tables/fact_fx/v00000001-3fa9c2d1/             staged writes, change sets and earlier versions
    _tables/fact_fx/_versions/00000002.json

An interrupted job therefore leaves the last committed version intact. Nothing is overwritten or deleted; `superseded`
lists the folders eligible for retention cleanup.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfgap.operators.latest import newest
from shelfgap.sources import files

HIDDEN_FOLDER = "_tables"
VERSIONS_FOLDER = "_versions"
# Marker file in a published snapshot that records the name of its original hidden folder.
SNAPSHOT_NAME_FILE = "_snapshot"
MAX_CHANGE_SETS = 16
# Session config for the bucket count. A table picks up the current value on each full rewrite.
BUCKETS_SETTING = "spark.shelfgap.buckets"
DEFAULT_BUCKETS = 8
# All snapshots are retained, so default to a high-ratio codec unless the session configures one.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class TableVersion:
    """Table state: a base snapshot plus change sets, which are merged on `keys` or appended if there are no keys."""

    number: int
    schema: dict
    snapshot: str
    change_sets: list[str]
    keys: list[str]
    note: dict
    buckets: int = 0
    is_published: bool = False


class Table:
    """A versioned table `name` in `folder`. Supports a single writer and any number of concurrent readers.

    A write can include commit metadata (`note`), such as an input watermark, which is committed with the data. With
    `bucket_by`, rows are hash-partitioned on that column into subfolders, so lookups read only the relevant buckets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, bucket_by: str | None = None
    ):
        self.spark, self.bucket_by = spark, bucket_by
        self.path = files.join(folder, name)
        self.home = files.join(folder, HIDDEN_FOLDER, name)

    def version(self) -> TableVersion | None:
        """Return the current version, or None if nothing has been committed."""
        path = files.find_last_match(
            self.spark, files.join(self.home, VERSIONS_FOLDER, "*.json")
        )
        return (
            TableVersion(**json.loads(files.read_text(self.spark, path)))
            if path
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def next_number(self) -> int:
        """Return the next version number."""
        version = self.version()
        return version.number + 1 if version else 1

    def note(self) -> dict:
        """Return the current version's commit metadata, or an empty dict if there is none."""
        version = self.version()
        return version.note if version else {}

    def read(self) -> DataFrame:
        """Read the current version. The result is immutable, but the next write invalidates it if it is published."""
        return self._rows(self._required_version())

    def read_near(self, values: DataFrame) -> DataFrame:
        """Read the current rows of the buckets containing the given `bucket_by` values, pruning all other buckets."""
        version = self._required_version()
        if not version.buckets:
            return self._rows(version)
        bucket_ids = [
            bucket
            for (bucket,) in values.select(self._bucket(version.buckets))
            .distinct()
            .collect()
        ]
        return self._rows(
            version, bucket_ids if len(bucket_ids) < version.buckets else None
        )

    def replace(
        self, rows: DataFrame, note: dict | None = None, **options
    ) -> DataFrame:
        """Replace the table's contents with `rows` and read them back. `options` are passed to the Parquet writer."""
        buckets = (
            int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            if self.bucket_by
            else 0
        )
        return self._commit(self._write_snapshot(rows, note, buckets, **options))

    def publish(
        self, rows: DataFrame, note: dict | None = None, unless_empty: bool = False
    ) -> DataFrame:
        """Replace the table's contents and expose them as plain Parquet at `path` until the next write.

        With `unless_empty`, an existing table is left unchanged if `rows` is empty. `rows` is evaluated only once.
        """
        staged = self._write_snapshot(rows, note, buckets=0)
        has_existing_table = staged.number > 1 or files.exists(self.spark, self.path)
        if unless_empty and has_existing_table and self._rows(staged).isEmpty():
            return (
                self._expose(self.version())
                if staged.number > 1
                else self.spark.read.parquet(self.path)
            )
        files.write_text(
            self.spark,
            files.join(self.home, staged.snapshot, SNAPSHOT_NAME_FILE),
            staged.snapshot,
        )
        return self._commit(replace(staged, is_published=True))

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete_flag: str | None = None,
        note: dict | None = None,
    ) -> DataFrame:
        """Upsert `rows` on `keys`, which must be unique and non-null, and return the full table.

        Rows where the `delete_flag` column is true are deleted instead. Only the given rows are written,
        so cost scales with the size of the change. The table is compacted every `MAX_CHANGE_SETS` upserts.
        The keys must uniquely determine the `bucket_by` value.
        """
        is_deleted = col(delete_flag) if delete_flag else lit(False)
        if not self.exists():
            columns = [name for name in rows.columns if name != delete_flag]
            return self.replace(rows.where(~is_deleted).select(*columns), note)
        if self.is_fragmented():
            self.compact()
        return self._add_change_set(rows, keys, is_deleted, note)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` without deduplicating, and return the full table."""
        return (
            self._add_change_set(rows, [], lit(False), None)
            if self.exists()
            else self.replace(rows)
        )

    def is_fragmented(self) -> bool:
        """Return whether the number of change sets has reached the compaction threshold."""
        version = self.version()
        return version is not None and len(version.change_sets) >= MAX_CHANGE_SETS

    def last_written(self) -> DataFrame:
        """Read only the rows from the latest write, so downstream steps do not have to recompute them."""
        version = self._required_version()
        return self._scan(
            StructType.fromJson(version.schema),
            [version.snapshot, *version.change_sets][-1:],
        )

    def compact(self) -> DataFrame:
        """Merge the change sets into a new snapshot."""
        rows, version = self.read(), self.version()
        return self.replace(rows, version.note) if version.change_sets else rows

    def superseded(self) -> list[str]:
        """List the folders of older versions and aborted writes, which new readers no longer need."""
        version = self.version()
        if version is None:
            return []
        data_folders = [
            name
            for name in files.list_names(self.spark, self.home)
            if name.startswith("v")
        ]
        cleanup_candidates = [
            name for name in data_folders if name < f"v{version.number + 1:08d}"
        ]
        active_folders = {version.snapshot, *version.change_sets}
        return [
            files.join(self.home, name)
            for name in cleanup_candidates
            if name not in active_folders
        ]

    def _required_version(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise MissingTableError(f"There is no table at {self.path}.")
        return version

    def _bucket(self, count: int) -> Column:
        return pmod(xxhash64(self.bucket_by), count)

    def _write(
        self, rows: DataFrame, version_number: int, buckets: int, **options
    ) -> str:
        name = f"v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        writer = rows.write
        if buckets:
            bucketed_df = rows.withColumn("_bucket", self._bucket(buckets)).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed_df.write.partitionBy("_bucket")
        writer.options(**options).parquet(files.join(self.home, name))
        return name

    def _write_snapshot(
        self, rows: DataFrame, note: dict | None, buckets: int, **options
    ) -> TableVersion:
        version_number = self.next_number()
        options.setdefault(
            "compression", self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)
        )
        snapshot = self._write(rows, version_number, buckets, **options)
        return TableVersion(
            version_number,
            rows.schema.jsonValue(),
            snapshot,
            [],
            [],
            note or {},
            buckets,
        )

    def _add_change_set(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        is_deleted: Column,
        note: dict | None,
    ) -> DataFrame:
        base = self._required_version()
        if base.change_sets and set(keys) != set(base.keys):
            raise ValueError(
                f"{self.path} is keyed by {base.keys}, not by {list(keys)}."
            )
        version_number = base.number + 1
        columns = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromJson(base.schema)
        ]
        changes_df = rows.select(
            *columns,
            lit(version_number).alias("_version"),
            is_deleted.alias("_deleted"),
        )
        change_sets = [
            *base.change_sets,
            self._write(changes_df, version_number, base.buckets),
        ]
        return self._commit(
            TableVersion(
                version_number,
                base.schema,
                base.snapshot,
                change_sets,
                [*keys],
                note or {},
                base.buckets,
            )
        )

    def _commit(self, version: TableVersion) -> DataFrame:
        path = files.join(self.home, VERSIONS_FOLDER, f"{version.number:08d}.json")
        files.write_text(self.spark, path, json.dumps(asdict(version)))
        return self._expose(version)

    def _exposed(self) -> str | None:
        """Return the name of the snapshot published at the table path, or None if there is none."""
        marker_path = files.join(self.path, SNAPSHOT_NAME_FILE)
        return (
            files.read_text(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else None
        )

    def _expose(self, version: TableVersion) -> DataFrame:
        """Archive any stale snapshot at the table path, move `version` there if it is published, and return its rows.

        Entire folders are renamed, so the path holds one complete version or, briefly, none. Externally written data
        is archived alongside the earlier versions and is never listed as superseded.
        """
        current = self._exposed()
        target = version.snapshot if version.is_published else None
        if current != target:
            if files.exists(self.spark, self.path):
                files.move(
                    self.spark,
                    self.path,
                    files.join(self.home, current or f"found-{uuid.uuid4().hex[:8]}"),
                )
            if target:
                files.move(self.spark, files.join(self.home, target), self.path)
        return self._rows(version)

    def _scan(
        self,
        schema: StructType,
        names: Sequence[str],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        published_snapshot = self._exposed()
        paths = [
            self.path if name == published_snapshot else files.join(self.home, name)
            for name in names
        ]
        if buckets is not None:
            bucket_paths = [
                files.join(path, f"_bucket={bucket}")
                for path in paths
                for bucket in buckets
            ]
            paths = [
                bucket_path
                for bucket_path in bucket_paths
                if files.exists(self.spark, bucket_path)
            ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _rows(
        self, version: TableVersion, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        if not version.keys:
            return self._scan(
                StructType.fromJson(version.schema),
                [version.snapshot, *version.change_sets],
                buckets,
            )
        snapshot_df = self._scan(
            StructType.fromJson(version.schema), [version.snapshot], buckets
        )
        change_schema = (
            StructType.fromJson(version.schema)
            .add("_version", "integer")
            .add("_deleted", "boolean")
        )
        changes_df = self._scan(change_schema, version.change_sets, buckets)
        unchanged_df = snapshot_df.join(changes_df, version.keys, "left_anti").select(
            *snapshot_df.columns
        )
        if len(version.change_sets) > 1:
            changes_df = newest(changes_df, version.keys, ["_version"])
        return unchanged_df.unionByName(
            changes_df.where(~col("_deleted")).select(*snapshot_df.columns)
        )
