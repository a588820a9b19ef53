"""Language identification using TF-IDF-weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from launchcast.llm.batches import Shared, annotate, iter_chunks
from launchcast.llm.calibration import fit_temperature
from launchcast.llm.classifier import (
    Ftrl,
    TrainingSample,
    calibration_logits,
    softmax,
    sum_by_key,
)
from launchcast.llm.ngrams import NUM_BUCKETS, NgramVectorizer, SparseRows

UNDETERMINED_LANGUAGE = "und"
NGRAMS = NgramVectorizer(char_orders=(1, 2, 3), lower_case=True)

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with sparse n-gram weights per language and a temperature to calibrate its logits."""

    languages: list[str]
    ngrams: NgramVectorizer
    weights: SparseRows | None
    temperature: float

    @classmethod
    def fit(
        cls, docs: DataFrame, max_rows: int = 10_000, optimizer: Ftrl = Ftrl()
    ) -> Self:
        """Train on documents that have a non-null ``lang`` and contain at least one letter.

        Document frequencies are computed over all such documents. The weights and temperature are fitted on a
        :class:`TrainingSample` of ``max_rows``. Any number of languages is supported; if no document qualifies, the
        model has no languages.
        """
        labelled = docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
        )
        sample = TrainingSample.draw(
            labelled, labelled.select("doc_id", col("lang").alias("label")), max_rows
        )
        if not sample.classes:
            return cls([], NGRAMS, None, 1.0)
        ngrams = replace(
            NGRAMS, idf=inverse_document_frequencies(labelled.select("text"))
        )
        weights = optimizer.fit(sample, ngrams)
        return cls(
            sample.classes,
            ngrams,
            weights,
            fit_temperature(*calibration_logits(sample, ngrams, weights)),
        )

    def predict(self, texts: pa.Array) -> dict:
        """Return ``lang_pred`` and ``score`` for a chunk of texts."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * len(texts),
                "score": np.zeros(len(texts)),
            }
        probabilities = softmax(
            self.ngrams.vectors(texts).times(self.weights) / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE),
            "score": pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
        }


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in sort order. Each row is scored independently.
    """
    shared_model = Shared(docs.sparkSession, model)
    return annotate(
        docs,
        "lang_pred string, score double",
        lambda texts: shared_model.value.predict(texts),
    )


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hash bucket."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_freqs = np.zeros(NUM_BUCKETS)
        for chunk in iter_chunks(batches, "text"):
            doc_freqs += np.bincount(
                NGRAMS.counts(chunk["text"]).buckets, minlength=NUM_BUCKETS
            )
        return np.arange(NUM_BUCKETS), doc_freqs[None]

    buckets, [counts] = sum_by_key(texts, count_doc_frequencies, 1)
    doc_freqs = np.bincount(buckets, counts, NUM_BUCKETS)
    # Every text is padded with spaces, so the maximum document frequency equals the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)
