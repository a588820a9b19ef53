"""Input change detection based on file paths, sizes and modification times, without reading file contents."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, format_string, lit, xxhash64

from launchcast.sources import storage

NO_FILES = "no files"


def compute_fingerprints(
    spark: SparkSession, locations: Iterable[str]
) -> dict[str, str]:
    """Return a fingerprint per location that changes when a data file in it is added, removed, renamed or rewritten.

    Spark lists the files and aggregates their metadata hashes, so only one row per location is collected. Marker and
    hidden files are excluded, since readers ignore them.
    """
    fingerprints = dict.fromkeys(locations, NO_FILES)
    all_files_df = None
    for location in fingerprints:
        if storage.exists(spark, location):
            files_df = spark.read.format("binaryFile").load(
                location, recursiveFileLookup=True
            )
            files_df = files_df.select(
                lit(location).alias("location"), "path", "length", "modificationTime"
            )
            all_files_df = (
                files_df if all_files_df is None else all_files_df.union(files_df)
            )
    if all_files_df is None:
        return fingerprints
    metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    fingerprint = format_string(
        "%d files, %d bytes, %016x", count("*"), F.sum("length"), metadata_hash
    )
    return fingerprints | dict(
        all_files_df.groupBy("location").agg(fingerprint).collect()
    )
