"""Shared storage for checkpoints and default outputs, with Hadoop file system helpers."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_LARGE_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder on storage that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="launchcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def unique_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/launchcast/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, purpose: str
) -> str:
    """Return ``out_dir`` if provided, otherwise a unique output path on shared storage."""
    folder = out_dir or unique_shared_path(spark, purpose)
    log.info("Outputs of %s are in %s", purpose, folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so it is computed once and survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def discard_checkpoint(spark: SparkSession, stored: RDD) -> None:
    """Unpersist an RDD checkpointed by this application and delete its files. The RDD must not be read again."""
    stored.unpersist()
    if checkpoint_dir := stored.getCheckpointFile():
        fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
        fs.delete(hadoop_path, True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, folder := unique_shared_path(spark, purpose)
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize_as_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, kept on shared storage until the application exits."""
    path = f"{create_scratch_folder(frame.sparkSession, purpose)}/table"
    frame.write.options(**_LARGE_TABLE_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporarily_stored(frame: DataFrame, purpose: str = "batch") -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but delete the files on context exit so long runs do not accumulate them."""
    spark = frame.sparkSession
    folder = unique_shared_path(frame.sparkSession, purpose)
    try:
        frame.write.options(**_LARGE_TABLE_OPTIONS).parquet(folder)
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def completed_at(spark: SparkSession, folder: str) -> int | None:
    """Return the commit time of ``folder`` in epoch milliseconds, or None if it is missing or incomplete."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker."""
    return completed_at(spark, folder) is not None


def contains_only_spark_output(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is missing or contains only part files, markers and hidden files."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    spark_files = fs.globStatus(
        resolve_hadoop_path(spark, f"{folder}/{{part-,_,.}}*")[1]
    )
    return len(spark_files) == len(fs.listStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its parent directories. Return False if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
