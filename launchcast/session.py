"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than planning a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Codegen produces several hundred classes per job, which are reused across folds and iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "12g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=256m -Xms2g",
    # Feeds compress well and are expensive to parse, so even small shuffles are worth partitioning across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative training runs hundreds of short Python tasks, each of which would otherwise wait for a TCP ACK.
    "spark.python.unix.domain.socket.enabled": "true",
}


def create_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in local mode with ``local_cores`` cores, or use the ``spark-submit`` master if unset."""
    builder = SparkSession.builder.appName("launchcast").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
