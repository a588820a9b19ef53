"""Partitioning, aggregation and Arrow/NumPy conversion helpers for distributed model training."""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from launchcast.sources.storage import materialize

MAX_ROWS_PER_TASK = 250_000
MAX_SMALL_TASKS = 32
MAX_SUMS_PER_MERGE = 32

# Partial sums are merged on the executors if their combined element count exceeds this limit.
MAX_NUMBERS_TO_DRIVER = 200_000

_GC_FREEZE_THRESHOLD = 20_000


def task_count(n_rows: int, rows_worth_a_task: int) -> int:
    """Return the number of tasks per training pass. Cluster size is ignored so that results don't depend on it."""
    return max(1, math.ceil(n_rows / rows_worth_a_task))


def fit_task_count(n_rows: int, rows_worth_a_task: int) -> int:
    """Like :func:`task_count`, but use larger tasks beyond ``MAX_SMALL_TASKS`` to limit overhead in multi-pass fits."""
    return min(
        task_count(n_rows, rows_worth_a_task),
        max(MAX_SMALL_TASKS, task_count(n_rows, MAX_ROWS_PER_TASK)),
    )


def tasks_for_cluster(spark: SparkSession, n_rows: int, rows_worth_a_task: int) -> int:
    """Like :func:`task_count`, but use larger tasks once all cores are busy. For partitioning-independent fits only."""
    max_tasks = max(
        spark.sparkContext.defaultParallelism, task_count(n_rows, MAX_ROWS_PER_TASK)
    )
    return min(task_count(n_rows, rows_worth_a_task), max_tasks)


def repartition_deterministically(
    games: DataFrame, n_tasks: int, key: Sequence[str] = ("appid",)
) -> DataFrame:
    """Repartition, sort and materialize ``games`` by ``key``. Seeded MLlib fits require a deterministic layout."""
    return materialize(games.repartition(n_tasks, *key).sortWithinPartitions(*key))


def freeze_loaded_modules() -> None:
    """Exclude loaded objects from the GC run after each Python task; scanning them takes longer than a short pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def broadcast_function(spark: SparkSession, function: Callable) -> Callable:
    """Broadcast a function so that workers cache it across jobs, and return a lightweight wrapper that calls it."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(function))
    return lambda *args: broadcast.value(*args)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped function, even where this package is not installed."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._function),)


def sum_over_rows(
    df: DataFrame, batch_sum: Callable[[pa.RecordBatch], np.ndarray], size: int = 1
) -> np.ndarray:
    """Sum the fixed-size arrays returned by ``batch_sum`` in one pass over a non-empty, materialized DataFrame.

    Partial sums are tree-aggregated in a fixed order, so the result, a flat array, is bitwise reproducible.
    If the array ``size`` is large, only the final total is collected to the driver.
    """
    schema = "task bigint, total binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_loaded_modules()
        total = sum(batch_sum(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"task": [TaskContext.get().partitionId()], "total": [total.tobytes()]}
            )

    def merge_partial_sums(sums: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial_sum)
            for partial_sum in sums.sort_by("task")["total"].to_pylist()
        )
        return pa.table(
            {
                "task": [sums["task"][0].as_py() // MAX_SUMS_PER_MERGE],
                "total": [total.tobytes()],
            }
        )

    sums, n_sums = df.mapInArrow(sum_partition, schema), df.rdd.getNumPartitions()
    while n_sums > min(MAX_SUMS_PER_MERGE, max(1, MAX_NUMBERS_TO_DRIVER // size)):
        merge_group = floor(col("task") / MAX_SUMS_PER_MERGE)
        sums = (
            sums.withColumn("merge", merge_group)
            .groupBy("merge")
            .applyInArrow(merge_partial_sums, schema)
        )
        n_sums = math.ceil(n_sums / MAX_SUMS_PER_MERGE)
    return np.frombuffer(merge_partial_sums(sums.toArrow())["total"][0].as_py())


def to_coo_triplets(
    entries: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a column of ``(position, value)`` lists to sparse COO row indices, column indices and values."""
    if isinstance(entries, pa.ChunkedArray):
        entries = entries.combine_chunks()
    col_indices, values = entries.flatten().flatten()
    row_indices = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
    return row_indices, col_indices.to_numpy(), values.to_numpy()


def to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. This is the inverse of :func:`to_matrix`."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def uniform_draws(appids: np.ndarray, draws: np.ndarray, seed: int) -> np.ndarray:
    """Return a deterministic uniform sample in [0, 1) per draw (row) and game (column), independent of partitioning."""
    streams = _splitmix64(
        _splitmix64(np.array([seed]).astype(np.uint64)) + draws.astype(np.uint64)
    )
    return (
        _splitmix64(streams[:, None] ^ _splitmix64(appids.astype(np.uint64)))
        >> np.uint64(11)
    ).view(np.int64) * 2.0**-53


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
