"""Multinomial logistic regression on hashed n-grams, fitted to a bounded sample of labelled documents.

Each task runs FTRL-Proximal (McMahan et al., 2013) over its own shard of the sample. After every round Spark averages
the shards' states, and the next round starts from that average (McDonald, Hall and Mann, 2010).

A class has weights only for the buckets that occur in its own examples, and weights zeroed by the L1 penalty are
dropped. The state therefore scales with the sample's n-grams rather than with buckets times classes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from launchcast.learning.batches import to_list_array, to_matrix
from launchcast.llm.batches import Shared, iter_chunks
from launchcast.llm.corpus import checkpoint, text_or_empty
from launchcast.llm.ngrams import NUM_BUCKETS, NgramVectorizer, SparseRows
from launchcast.operators.ordering import (
    add_partitioned_running_totals,
    partition_by_range,
)
from launchcast.operators.records import first_per_key

MIN_ROWS_PER_CLASS = 100
CALIBRATION_INTERVAL = 5
ROWS_PER_SHARD = 1000


@dataclass(frozen=True)
class TrainingSample:
    """A checkpointed sample of ``text`` and ``target``, an index into ``classes``.

    The ``calibrates`` flag holds out every fifth row of each class in a shard for calibration.
    """

    rows: DataFrame
    classes: list
    n_shards: int

    @classmethod
    def draw(cls, docs: DataFrame, labels: DataFrame, max_rows: int) -> Self:
        """Draw a stratified sample of ``labels`` (``doc_id``, ``label``) and join it to the texts in ``docs``.

        Each class contributes up to its proportional share of ``max_rows`` in hash order, with a minimum quota of
        ``MIN_ROWS_PER_CLASS``. Rows with a null id or label are dropped, and ids are deduplicated, keeping the
        smallest label and text.
        """
        hashed_labels = labels.select(
            "doc_id", "label", xxhash64(col("doc_id").cast("bigint")).alias("lot")
        ).dropna()
        group_cols = ["label"]
        order_cols = ["lot", "doc_id"]
        partitioned = partition_by_range(
            hashed_labels.distinct(), group_cols, order_cols
        )
        class_counts = dict(partitioned.groupBy("label").count().collect())

        classes = sorted(class_counts)
        n_labelled = max(1, sum(class_counts.values()))
        n_shards = math.ceil(min(n_labelled, max_rows) / ROWS_PER_SHARD)
        quota = greatest(
            col("total_place") * max_rows / n_labelled, lit(MIN_ROWS_PER_CLASS)
        )
        sampled = add_partitioned_running_totals(
            partitioned, group_cols, order_cols, {"place": lit(1)}
        ).filter(col("place") <= quota)
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled), "doc_id"
        )
        row_number = F.row_number().over(
            Window.partitionBy("shard", "label").orderBy(*order_cols)
        )
        rows = (
            first_per_key(texts, ["doc_id"], ["label", "text"])
            .withColumn("shard", pmod("lot", n_shards).cast("int"))
            .repartitionById(n_shards, "shard")
            .withColumn("calibrates", row_number % CALIBRATION_INTERVAL == 0)
            .withColumn("target", array_position(lit(classes), col("label")) - 1)
            .sortWithinPartitions(*order_cols)
        )
        return cls(
            checkpoint(rows.select("text", "target", "calibrates")), classes, n_shards
        )


class FtrlState(NamedTuple):
    """Sparse FTRL optimizer state.

    ``keys`` is sorted, with each key encoded as ``bucket * n_classes + class``. The two rows of ``sums`` accumulate
    the gradients (``z``) and squared gradients (``n``) per key.
    """

    n_classes: int
    keys: np.ndarray = np.empty(0, np.int64)
    sums: np.ndarray = np.empty((2, 0), np.float32)

    def widened(self, new_keys: np.ndarray) -> Self:
        """Return a copy extended with ``new_keys``, initializing missing accumulators to zero."""
        keys = np.union1d(self.keys, new_keys)
        sums = np.zeros((2, len(keys)), np.float32)
        sums[:, np.searchsorted(keys, self.keys)] = self.sums
        return type(self)(self.n_classes, keys, sums)

    def keys_of(self, vectors: SparseRows, targets: np.ndarray) -> np.ndarray:
        """Return the distinct (bucket, class) keys that occur in the given examples."""
        return np.unique(
            vectors.buckets * self.n_classes
            + np.repeat(targets, np.diff(vectors.bounds))
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimizer with an elastic-net penalty.

    The per-bucket learning rate is ``alpha / (beta + sqrt(n))``.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    rounds: int = 2
    passes_per_round: int = 3

    def weights(self, state: FtrlState) -> SparseRows:
        """Compute the model weights from ``state``, with one row per class."""
        buckets, classes = np.divmod(state.keys, state.n_classes)
        return SparseRows.of(
            state.n_classes, classes, buckets, self._minimum(*state.sums)
        )

    def learn(self, state: FtrlState, vectors: SparseRows, targets: np.ndarray) -> None:
        """Update ``state`` in place, one example at a time. It must already contain the examples' keys."""
        offsets = np.searchsorted(
            state.keys, np.arange(NUM_BUCKETS + 1) * state.n_classes
        )
        classes, (all_z, all_n) = state.keys % state.n_classes, state.sums
        for start, end, target in zip(
            vectors.bounds[:-1], vectors.bounds[1:], targets, strict=True
        ):
            buckets = vectors.buckets[start:end]
            key_counts = offsets[buckets + 1] - offsets[buckets]
            active_indices = np.repeat(
                offsets[buckets + 1] - np.cumsum(key_counts), key_counts
            ) + np.arange(key_counts.sum())
            z = all_z[active_indices]
            n = all_n[active_indices]
            active_classes = classes[active_indices]
            values = np.repeat(vectors.values[start:end], key_counts)
            weights = self._minimum(z, n)
            errors = softmax(
                np.bincount(active_classes, values * weights, state.n_classes)
            ).astype(np.float32)
            errors[target] -= 1
            gradient = values * errors[active_classes]
            updated_n = n + gradient * gradient
            all_z[active_indices] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
            )
            all_n[active_indices] = updated_n

    def fit(self, sample: TrainingSample, vectorizer: NgramVectorizer) -> SparseRows:
        """Fit the weights of each class, excluding the rows held out for calibration."""
        state = FtrlState(len(sample.classes))
        for _ in range(self.rounds):
            keys, deltas = self._summed_changes(
                sample.rows.filter(~col("calibrates")), vectorizer, state
            )
            state = state.widened(keys)
            state.sums[:, np.searchsorted(state.keys, keys)] += deltas / sample.n_shards
        return self.weights(state)

    def _minimum(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def _summed_changes(
        self, shards: DataFrame, vectorizer: NgramVectorizer, state: FtrlState
    ) -> tuple[np.ndarray, np.ndarray]:
        shared_state = Shared(shards.sparkSession, state)

        def train_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> tuple[np.ndarray, np.ndarray]:
            examples = [
                (vectorizer.vectors(chunk["text"]), chunk["target"].to_numpy())
                for chunk in iter_chunks(batches, "text")
            ]
            initial_state = shared_state.value
            local_state = initial_state.widened(
                np.concatenate(
                    [
                        initial_state.keys[:0],
                        *(initial_state.keys_of(*example) for example in examples),
                    ]
                )
            )
            initial_sums = local_state.sums.copy()
            for vectors, targets in examples * self.passes_per_round:
                self.learn(local_state, vectors, targets)
            return local_state.keys, local_state.sums - initial_sums

        summed_deltas = sum_by_key(shards, train_shard, 2)
        shared_state.release()
        return summed_deltas


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sum_by_key(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]],
    n_values: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``partition_fn`` to each partition and sum the results by key.

    The function returns keys and a matrix with ``n_values`` rows and one column per key. All-zero columns are dropped
    before the shuffle.
    """
    value_cols = [f"value_{index}" for index in range(n_values)]

    def emit_nonzero_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, matrix = partition_fn(batches)
        yield pa.record_batch(
            [keys, *matrix.astype(np.float64)], ["key", *value_cols]
        ).filter(matrix.any(axis=0))

    schema = ", ".join(["key bigint", *(f"{name} double" for name in value_cols)])
    keys, *sums = (
        df.mapInArrow(emit_nonzero_columns, schema)
        .groupBy("key")
        .sum(*value_cols)
        .toArrow()
        .columns
    )
    return keys.to_numpy(), np.stack(sums)


def calibration_logits(
    sample: TrainingSample, vectorizer: NgramVectorizer, weights: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits and targets of the held-out calibration rows."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            logits = to_list_array(vectorizer.vectors(chunk["text"]).times(weights))
            yield pa.record_batch({"logits": logits, "target": chunk["target"]})

    scored = (
        sample.rows.filter("calibrates")
        .mapInArrow(score, "logits array<double>, target bigint")
        .toArrow()
    )
    logits = (
        to_matrix(scored["logits"])
        if scored.num_rows
        else np.empty((0, len(sample.classes)))
    )
    return logits, scored["target"].to_numpy()
