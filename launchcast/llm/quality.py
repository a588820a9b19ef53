"""Score document quality with two heuristic rules and a calibrated word and character n-gram classifier."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from launchcast.llm.batches import (
    WHITE_SPACE,
    Shared,
    TokenizedChunk,
    annotate,
    byte_lookup_table,
    flatten_bytes,
)
from launchcast.llm.calibration import platt_scaling, sigmoid
from launchcast.llm.classifier import Ftrl, TrainingSample, calibration_logits
from launchcast.llm.ngrams import NUM_BUCKETS, NgramVectorizer, SparseRows

SYMBOLS = b"#*$%&|<>"
NGRAMS = NgramVectorizer(char_orders=(2, 3), with_words=True)

_SEPARATORS = byte_lookup_table(WHITE_SPACE)
_TEXT_STATS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class QualityModel:
    """A linear model over n-gram features that predicts the log-odds of a text being high quality."""

    weights: SparseRows
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        optimizer: Ftrl = Ftrl(),
    ) -> Self:
        """Train on a :class:`TrainingSample` of up to ``max_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

        If the sample lacks either class, return a constant model that predicts 0.5 for every text.
        """
        valid_labels_df = labels.filter(col("quality").isin(0, 1)).select(
            "doc_id", col("quality").alias("label")
        )
        sample = TrainingSample.draw(
            docs,
            valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"),
            max_rows,
        )
        if len(sample.classes) < 2:
            return cls(_to_sparse_row(np.zeros(NUM_BUCKETS)), 0.0)
        weights = optimizer.fit(sample, NGRAMS)
        logits, targets = calibration_logits(sample, NGRAMS, weights)
        slope, intercept = platt_scaling(logits[:, 1] - logits[:, 0], targets == 1)
        negative_weights, positive_weights = weights.dense_rows()
        return cls(
            _to_sparse_row(slope * (positive_weights - negative_weights)), intercept
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a chunk is high quality."""
        return sigmoid(NGRAMS.vectors(texts).times(self.weights)[:, 0] + self.intercept)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the :func:`compute_text_stats` columns, ``quality_score`` and filter flags in one pass without a shuffle.

    ``base_failed`` is true if a document has too few words or too many repeated words, which includes null and empty
    texts. ``kept`` is true if it passes both rules and scores at least ``min_score``. Rows are scored independently.
    """
    shared_model = Shared(docs.sparkSession, model)

    def score_chunk(texts: pa.Array) -> dict:
        return compute_text_stats(texts) | {
            "quality_score": shared_model.value.probabilities(texts)
        }

    n_words = col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flags = {
        "base_failed": fails_rules,
        "kept": ~fails_rules & (col("quality_score") >= min_score),
    }
    return annotate(
        docs, f"{_TEXT_STATS_SCHEMA}, quality_score double", score_chunk
    ).withColumns(flags)


def compute_text_stats(texts: pa.Array) -> dict:
    """Count each text's words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and
    words covered by a word trigram that occurs more than once in the text. Words are split on ASCII whitespace.
    """
    words = TokenizedChunk.split(texts, _SEPARATORS)
    n_spaces = pc.binary_length(texts).to_numpy() - np.diff(
        flatten_bytes(words.values)[1][words.bounds]
    )
    encoded = texts.cast(pa.binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
    }


def _to_sparse_row(weights: np.ndarray) -> SparseRows:
    return SparseRows.of(1, np.zeros(NUM_BUCKETS), np.arange(NUM_BUCKETS), weights)


def _count_repeated_words(words: TokenizedChunk) -> np.ndarray:
    rows = words.rows
    ids = _dictionary_encode(words.values)
    bigram_ids = _dictionary_encode(
        pa.array((rows[:-2] * len(ids) + ids[:-2]) * len(ids) + ids[1:-1])
    )
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigram_ids = _dictionary_encode(
        pa.array((bigram_ids * len(ids) + ids[2:])[starts])
    )
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1][:, None] + np.arange(3)
    ] = True
    return np.bincount(rows[is_repeated], minlength=len(words.counts))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
