"""Idempotent upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from launchcast.operators.records import first_per_key, filter_by_keys
from launchcast.sources import storage
from launchcast.sources.files import write_parquet
from launchcast.sources.tables import create_local_df

SNAPSHOT, CHANGES = "snapshot", "changes"
SNAPSHOT_EVERY = 16


class _VersionFolder(NamedTuple):
    version: int
    kind: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned Parquet directories of changed rows.

    Write cost is proportional to the changes, and a version is committed only once Spark writes its success marker.
    Rewriting a committed version is a no-op, so an interrupted merge or a replayed micro-batch is safe to rerun.
    A full snapshot every ``SNAPSHOT_EVERY`` versions bounds read amplification. Concurrent writers are not supported.
    Files are never deleted; directories older than the last two snapshots can be expired externally.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    schema: StructType

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return next((folder.version for folder in self._live_folders()), None)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, optionally filtered to ``keys``."""

        def apply_key_filter(df: DataFrame) -> DataFrame:
            return df if keys is None else filter_by_keys(df, keys)

        folders = self._live_folders(before)
        if folders and folders[-1].kind == SNAPSHOT:
            snapshot_df = apply_key_filter(
                self.spark.read.schema(self.schema).parquet(
                    self._folder(*folders.pop())
                )
            )
        else:
            snapshot_df = create_local_df(self.spark, [], self.schema)
        if not folders:
            return snapshot_df

        reader = self.spark.read.schema(
            StructType([*self.schema]).add("_deleted", "boolean")
        )
        version_dfs = [
            reader.parquet(self._folder(*f)).withColumn("_version", lit(f.version))
            for f in folders
        ]
        changes_df = apply_key_filter(reduce(DataFrame.unionByName, version_dfs))
        latest_df = (
            changes_df
            if len(version_dfs) == 1
            else first_per_key(changes_df, self.key, [desc("_version")])
        )
        unchanged_df = snapshot_df.join(changes_df, list(self.key), "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.unionByName(
            latest_df.filter(~col("_deleted")).select(*self.schema.names)
        )

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 if the table does not exist."""
        if self.latest_version() is None:
            write_parquet(df.select(*self.schema.names), self._folder(0, SNAPSHOT))

    def merge(
        self, version: int, changes_df: DataFrame, delete_if: Column | bool = False
    ) -> None:
        """Upsert each row of ``changes_df``, or delete its key where ``delete_if`` is true. Keys must be unique."""
        if not storage.is_complete(self.spark, self._folder(version, CHANGES)):
            flagged_df = changes_df.select(
                *self.schema.names, lit(delete_if).eqNullSafe(True).alias("_deleted")
            )
            write_parquet(flagged_df, self._folder(version, CHANGES))
        if len(self._live_folders(version + 1)) > SNAPSHOT_EVERY:
            write_parquet(self.read(version + 1), self._folder(version, SNAPSHOT))

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}.{kind}"

    def _live_folders(self, before: int | None = None) -> list[_VersionFolder]:
        """List the committed version directories, newest first, up to and including the latest snapshot."""
        folders = []
        for name in reversed(storage.list_names(self.spark, self.path)):
            version, _, kind = name.partition(".")
            is_candidate = kind in (SNAPSHOT, CHANGES) and (
                before is None or int(version) < before
            )
            if is_candidate and storage.is_complete(self.spark, f"{self.path}/{name}"):
                folders.append(_VersionFolder(int(version), kind))
                if kind == SNAPSHOT:
                    break
        return folders
