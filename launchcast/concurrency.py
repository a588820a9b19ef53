"""Submit independent Spark jobs concurrently to keep the cluster busy between stages."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    limit: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run ``actions`` in up to ``limit`` threads that inherit the caller's job group. Return results in input order."""
    with ThreadPoolExecutor(min(limit, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
