"""Versioned storage with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new numbered directory under the target path and is committed by adding a marker file.
Readers therefore see either the old or the new version, and a job can read the version it is replacing. Data in use
is never renamed or deleted, as object stores cannot do that atomically. Each path supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrade.functions.values import quoted
from roadgrade.sources import files
from roadgrade.sources.scratch import checkpoint

MARKER, LAYOUT = "_COMMITTED", "_LAYOUT"
WHOLE, CHANGE = "whole", "change"
COMPACT_EVERY = 32

# Maximum number of keys to push down as a filter that prunes buckets, files and row groups.
MAX_FILTER_KEYS = 1000

# Version directories created by this process, which are the only ones it may delete.
_OWN_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class Version:
    """A committed write: either a full snapshot (`WHOLE`) or a delta (`CHANGE`) on top of earlier versions."""

    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class VersionedPath:
    """A path that holds the committed versions of a table, a model or any other directory of files."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        versions_by_number = {}
        for marker_path in files.glob(
            self.spark, f"{files.escape_glob(self.path)}/*/{MARKER}"
        ):
            version_dir = marker_path.removesuffix(f"/{MARKER}")
            version_number, kind, _ = version_dir.rpartition("/")[2].split("-")
            versions_by_number[int(version_number)] = Version(
                int(version_number), kind, version_dir
            )
        return list(versions_by_number.values())

    def has(self, version_number: int) -> bool:
        """Return whether the given version is committed."""
        return bool(
            files.glob(
                self.spark,
                f"{files.escape_glob(self.path)}/{version_number:010d}-*/{MARKER}",
            )
        )

    def current(self, before: int | None = None) -> list[Version]:
        """Return the latest snapshot and its subsequent deltas, considering only versions below `before` if set."""
        versions = [
            version
            for version in self.versions()
            if before is None or version.number < before
        ]
        if not versions:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return _versions_since_last_snapshot(versions)

    def superseded(self) -> list[Version]:
        """Return the versions that new readers no longer need and a retention policy can expire."""
        min_active_version = self.current()[0].number
        return [
            version
            for version in self.versions()
            if version.number < min_active_version
        ]

    def expire(self) -> None:
        """Delete superseded versions written by this process.

        The most recently superseded snapshot and its deltas are retained because they may still be in use.
        """
        superseded = self.superseded()
        for version in superseded[
            : len(superseded) - len(_versions_since_last_snapshot(superseded))
        ]:
            if version.folder in _OWN_FOLDERS:
                fs, hadoop_path = files.resolve_path(self.spark, version.folder)
                fs.delete(hadoop_path, True)
                _OWN_FOLDERS.remove(version.folder)

    @contextmanager
    def new_version(
        self, kind: str = WHOLE, version_number: int | None = None
    ) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        if version_number is None:
            version_number = max(
                (version.number + 1 for version in self.versions()), default=0
            )
        version_dir = (
            f"{self.path}/{version_number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        )
        yield version_dir
        files.write_text(self.spark, f"{version_dir}/{MARKER}", "")
        _OWN_FOLDERS.add(files.qualify_path(self.spark, version_dir))


@dataclass(frozen=True)
class Table(VersionedPath):
    """A versioned Parquet table. Writes to an already committed version are skipped, making retries idempotent."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before version `before` was written."""
        return self._scan(self.current(before))

    def replace(self, df: DataFrame, version_number: int | None = None) -> None:
        """Overwrite the table with `df`."""
        self._write(df, WHOLE, version_number)

    def append(self, df: DataFrame, version_number: int | None = None) -> None:
        """Append `df` to the table."""
        self._write(df, CHANGE, version_number)

    def _write(self, df: DataFrame, kind: str, version_number: int | None) -> None:
        if version_number is None or not self.has(version_number):
            with self.new_version(kind, version_number) as version_dir:
                df.write.parquet(version_dir)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.parquet(*(version.folder for version in versions))


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per non-null `key`. An upsert writes only the changed rows.

    Snapshots are bucketed by key, with one bucket per shuffle partition of the session that creates them.
    Reads and compaction repartition only the deltas to match those buckets and never shuffle the snapshot.
    """

    key: Sequence[str]
    compact_every: int = COMPACT_EVERY

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key."""
        return self._merge(self.current(before))

    def rows_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the distinct keys in `keys_df`. For small key sets, only matching buckets and row groups are read."""
        return (
            self.read(before)
            .where(build_key_filter(keys_df))
            .join(keys_df.hint("shuffle_hash"), list(self.key), "left_semi")
        )

    def replace(self, df: DataFrame, version_number: int | None = None) -> None:
        """Overwrite the table with a bucketed snapshot of `df`."""
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._write_buckets(
            df.repartition(n_buckets, *self.key), n_buckets, version_number
        )

    def upsert(self, df: DataFrame, version_number: int | None = None) -> None:
        """Upsert `df`, which must have one row per key. Periodic compaction rewrites every bucket."""
        active_versions = _versions_since_last_snapshot(self.versions())
        if not active_versions:
            self.replace(df, version_number)
        elif len(active_versions) < self.compact_every:
            self.append(
                df,
                (
                    active_versions[-1].number + 1
                    if version_number is None
                    else version_number
                ),
            )
        else:
            self._write_buckets(
                self._merge(active_versions, df),
                self._layout(active_versions[0])[1],
                version_number,
            )
            self.expire()

    def _merge(
        self, versions: Sequence[Version], *pending_deltas: DataFrame
    ) -> DataFrame:
        snapshot_df = self._scan_buckets(versions[0])
        deltas = [*(self._scan([version]) for version in versions[1:]), *pending_deltas]
        if not deltas:
            return snapshot_df
        changed_df = self._newest(deltas, self._layout(versions[0])[1])
        changed_df = checkpoint(changed_df) if pending_deltas else changed_df
        unchanged_df = snapshot_df.join(
            changed_df.select(*self.key).hint("shuffle_hash"),
            list(self.key),
            "left_anti",
        )
        return changed_df.unionByName(unchanged_df)

    def _write_buckets(
        self, df: DataFrame, n_buckets: int, version_number: int | None
    ) -> None:
        if version_number is None or not self.has(version_number):
            with self.new_version(
                WHOLE, version_number
            ) as version_dir, _temporary_external_table(df.sparkSession) as table_name:
                writer = df.write.bucketBy(n_buckets, *self.key).sortBy(*self.key)
                writer.saveAsTable(
                    table_name,
                    "parquet",
                    path=files.qualify_path(self.spark, version_dir),
                )
                files.write_text(
                    self.spark,
                    f"{version_dir}/{LAYOUT}",
                    json.dumps([df.schema.toDDL(), n_buckets]),
                )

    def _scan_buckets(self, version: Version) -> DataFrame:
        schema_ddl, n_buckets = self._layout(version)
        storage_clause = f"USING parquet CLUSTERED BY ({', '.join(map(quoted, self.key))}) INTO {n_buckets} BUCKETS"
        with _temporary_external_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) {storage_clause} LOCATION {version.folder!r}"
            )
            return self.spark.table(table_name)

    def _layout(self, version: Version) -> tuple[str, int]:
        """Read the schema DDL and bucket count, which cannot be inferred from the data files of an empty table."""
        return tuple(
            json.loads(files.read_text(self.spark, f"{version.folder}/{LAYOUT}"))
        )

    def _newest(self, deltas: Sequence[DataFrame], n_buckets: int) -> DataFrame:
        # Each delta has at most one row per key, so no window partition exceeds `compact_every` rows.
        indexed_deltas = [
            delta.withColumn("_change", F.lit(index))
            for index, delta in enumerate(deltas)
        ]
        partitioned_df = reduce(DataFrame.unionByName, indexed_deltas).repartition(
            n_buckets, *self.key
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_change"))
        )
        return (
            partitioned_df.withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_change", "_age")
        )


def build_key_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate that matches every row whose key is in `keys_df`. It may also match other rows."""
    # Dates and timestamps may not round-trip through Python exactly, so they are matched by the join instead.
    filter_columns = [
        name for name, dtype in keys_df.dtypes if dtype in ("string", "int", "bigint")
    ]
    rows = keys_df.select(*filter_columns).take(MAX_FILTER_KEYS + 1)
    filters = (
        F.col(name).isin([row[name] for row in rows])
        for name in filter_columns
        if len(rows) <= MAX_FILTER_KEYS
    )
    return reduce(and_, filters, F.lit(True))


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    read_session: SparkSession | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back in `read_session`, by default the session of `df`."""
    with VersionedPath(df.sparkSession, path).new_version() as version_dir:
        df.write.partitionBy(*partition_by).parquet(version_dir)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(version_dir)


def publish_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Replace the model at `path`. The previous version stays active until the new one is committed."""
    with VersionedPath(spark, path).new_version() as version_dir:
        model.write().session(spark).save(version_dir)


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load the latest model published at `path`."""
    return DefaultParamsReader.loadParamsInstance(
        VersionedPath(spark, path).current()[-1].folder, spark
    )


def _versions_since_last_snapshot(versions: list[Version]) -> list[Version]:
    return versions[
        max(
            (index for index, version in enumerate(versions) if version.kind == WHOLE),
            default=0,
        ) :
    ]


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name and drop the table on exit, leaving its files in place.

    This is needed because Spark reads bucketing metadata only from the catalog.
    """
    table_name = f"roadgrade_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
