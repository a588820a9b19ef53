"""The shared directory where jobs store their outputs for downstream jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from launchcast.concurrency import run_concurrently
from launchcast.reporting import log_table
from launchcast.sources import storage
from launchcast.sources.files import write_parquet
from launchcast.sources.fingerprints import compute_fingerprints
from launchcast.sources.keyed_table import KeyedTable
from launchcast.sources.tables import create_local_df

REPORTS_DIR = "reports"
LINEAGE_DIR = "made_from"

_FINGERPRINTS_SCHEMA = "location string, fingerprint string"


class MissingOutputError(FileNotFoundError):
    """Raised when a required upstream output is missing or incomplete."""


@dataclass(frozen=True)
class Workspace:
    """Named outputs under a root directory. Jobs write only to their own outputs, never to the root itself."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None, purpose: str) -> Self:
        """Open the workspace in ``out_dir``, defaulting to a new directory on shared storage."""
        return cls(spark, storage.resolve_output_folder(spark, out_dir, purpose))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def has(self, *names: str) -> bool:
        """Return whether all the named outputs are complete."""
        return all(storage.is_complete(self.spark, self.path(name)) for name in names)

    def is_newer(self, names: Sequence[str], than: Sequence[str]) -> bool:
        """Return whether both sets of outputs are complete and none in ``names`` is older than any in ``than``."""
        output_times, reference_times = (
            [storage.completed_at(self.spark, self.path(name)) for name in group]
            for group in (names, than)
        )
        return None not in output_times + reference_times and min(output_times) >= max(
            reference_times, default=0
        )

    @contextmanager
    def making(self, name: str, sources: Sequence[str]) -> Iterator[None]:
        """Record the source fingerprints as lineage for the output written inside the ``with`` block.

        They are computed before the block and saved after it, so mid-run changes and interrupted runs are detected.
        """
        fingerprints = compute_fingerprints(self.spark, sources)
        yield
        self.write(
            f"{LINEAGE_DIR}/{name}",
            create_local_df(
                self.spark, fingerprints.items(), _FINGERPRINTS_SCHEMA
            ).coalesce(1),
        )

    def changed_sources(
        self, name: str, sources: Sequence[str] | None = None
    ) -> list[str]:
        """Return the sources that changed since the output was written or have no valid recorded fingerprint.

        ``sources`` defaults to those recorded in the output's lineage.
        """
        lineage_name, recorded_fingerprints = f"{LINEAGE_DIR}/{name}", {}
        if self.is_newer([lineage_name], than=[name]):
            recorded_fingerprints = dict(
                self.spark.read.schema(_FINGERPRINTS_SCHEMA)
                .parquet(self.path(lineage_name))
                .collect()
            )
        current_fingerprints = compute_fingerprints(
            self.spark, recorded_fingerprints if sources is None else sources
        )
        return [
            location
            for location, fingerprint in current_fingerprints.items()
            if recorded_fingerprints.get(location) != fingerprint
        ]

    def require(self, *names: str) -> None:
        """Raise :class:`MissingOutputError` if any named output is missing or incomplete."""
        if missing := [name for name in names if not self.has(name)]:
            raise MissingOutputError(
                f"{self.folder} has no complete {', '.join(missing)}: run earlier stages first."
            )

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet output, which must be complete."""
        self.require(name)
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named output with ``df`` and return it read back from storage."""
        return write_parquet(df, self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently with :meth:`write`."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, *entry) for entry in tables.items()]
        )
        return dict(zip(tables, written_dfs, strict=True))

    def report(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build small report tables concurrently, write them under ``REPORTS_DIR`` and log them."""

        def publish_report(name: str) -> DataFrame:
            report_df = self.write(f"{REPORTS_DIR}/{name}", builders[name]())
            log_table(name, report_df)
            return report_df

        reports = run_concurrently(
            self.spark, [partial(publish_report, name) for name in builders]
        )
        return dict(zip(builders, reports, strict=True))

    def keyed_table(
        self, name: str, schema: StructType, *key_columns: str
    ) -> KeyedTable:
        """Return the named output as a :class:`KeyedTable` that supports upserts."""
        return KeyedTable(self.spark, self.path(name), key_columns, schema)
