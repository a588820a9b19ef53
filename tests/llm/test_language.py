import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from launchcast.llm.calibration import fit_temperature
from launchcast.llm.classifier import (
    MIN_ROWS_PER_CLASS,
    Ftrl,
    TrainingSample,
    FtrlState,
    softmax,
)
from launchcast.llm.corpus import read_corpus_table
from launchcast.llm.language import NGRAMS, LanguageModel, identify_language
from launchcast.llm.ngrams import NUM_BUCKETS
from launchcast.llm.queries import language_predictions
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages that share half of their syllables.
LANGUAGES = {"aa": "ka to mi ren", "bb": "ka to sch ü", "cc": "ka to да не"}


def labelled_rows(counts: dict[str, int]) -> list[tuple]:
    langs = [lang for lang, count in counts.items() for _ in range(count)]
    return [
        (doc_id, random_text(doc_id, 12, LANGUAGES[lang].split()), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def predictions(spark, small_dir):
    return language_predictions(spark, small_dir).toArrow()


def test_held_out_predictions_are_accurate_and_calibrated(predictions, small_dir):
    true_labels = dict(read_sample_rows(small_dir, columns=("doc_id", "lang")))
    rows = predictions.to_pandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out]
    accuracy = (held_out.lang_pred == held_out.doc_id.map(true_labels)).mean()
    assert (
        len(rows) == len(true_labels)
        and accuracy >= 0.96
        and abs(held_out.score.mean() - accuracy) < 0.05
    )


def test_held_out_documents_do_not_leak_into_training(
    spark, predictions, small_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    masked_columns = {
        name: when(is_held_out, "zz").otherwise(col(name)) for name in ("text", "lang")
    }
    read_corpus_table(spark, small_dir, "documents").withColumns(
        masked_columns
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected_df = spark.createDataFrame(predictions).where("NOT held_out")
    assert_same_rows(
        language_predictions(spark, str(tmp_path)).where("NOT held_out"), expected_df
    )


def test_learns_rare_language_across_shards_and_computes_idf_on_all_rows(spark):
    rows = labelled_rows({"aa": 4000, "bb": 900, "cc": 40})
    docs = create_local_df(spark, rows, SCHEMA)
    model = LanguageModel.fit(docs, max_rows=2500)
    assert identify_language(docs, model).where("lang_pred != lang").count() == 0
    doc_freqs = np.bincount(
        NGRAMS.counts(pa.array([text for _, text, _ in rows])).buckets,
        minlength=NUM_BUCKETS,
    )
    assert np.allclose(model.ngrams.idf, 1 + np.log((1 + len(rows)) / (1 + doc_freqs)))


def test_sample_size_is_bounded_with_duplicate_rows(spark):
    docs = create_local_df(spark, labelled_rows({"aa": 900, "cc": 5}) * 2, SCHEMA)
    sample = TrainingSample.draw(
        docs, docs.withColumnRenamed("lang", "label"), max_rows=2 * MIN_ROWS_PER_CLASS
    )
    class_counts = row_multiset(sample.rows, "target")
    assert (
        sample.classes == ["aa", "cc"]
        and class_counts[1,] == 5
        and 195 <= class_counts[0,] <= 200
    )


def test_texts_without_letters_are_undetermined(spark):
    model = LanguageModel.fit(
        create_local_df(
            spark, [*labelled_rows({"aa": 3}), (7, None, "xx"), (8, "a", None)], SCHEMA
        )
    )
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 🎮")]
    for text, lang, score in (
        identify_language(documents(spark, rows), model).drop("doc_id").collect()
    ):
        assert (lang, score) == (
            ("aa", 1) if any(map(str.isalpha, text or "")) else ("und", 0)
        )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = create_local_df(spark, [(1, "some text", None)], SCHEMA)
    assert row_multiset(
        identify_language(docs, LanguageModel.fit(docs)), "lang_pred", "score"
    ) == {("und", 0): 1}


def test_stronger_l1_penalty_gives_sparser_weights():
    rows = labelled_rows({"aa": 30, "bb": 30})
    order = np.random.default_rng(0).permutation(len(rows))
    vectors = NGRAMS.vectors(pa.array([rows[i][1] for i in order]))
    targets = (order >= 30).astype(int)

    def fit_and_count_weights(optimizer: Ftrl) -> int:
        state = FtrlState(2).widened(FtrlState(2).keys_of(vectors, targets))
        optimizer.learn(state, vectors, targets)
        assert (vectors.times(optimizer.weights(state)).argmax(axis=1) == targets).all()
        return len(optimizer.weights(state).values)

    assert fit_and_count_weights(Ftrl(l1=0.3)) < fit_and_count_weights(Ftrl(l1=0)) / 2


def test_vectors_match_reference_ngram_counts():
    for text in ("Abab\tab ab", random_text(0, 12), "да 🎮🎮🎮"):
        padded = f" {text.lower()} ".replace("\t", " ")
        counts = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        # The three n-grams that would run past the end share one bucket, which acts as an intercept.
        expected = np.sort(1 + np.log([*counts.values(), 3]))
        assert np.sort(NGRAMS.vectors(pa.array([text])).values) == pytest.approx(
            expected / np.linalg.norm(expected)
        )


def test_training_pass_matches_published_ftrl_update_rule():
    rows = random.Random(0).sample(labelled_rows({"aa": 8, "bb": 8, "cc": 8}), 24)
    vectors = NGRAMS.vectors(pa.array([text for _, text, _ in rows]))
    ftrl = Ftrl()
    targets = np.array([list(LANGUAGES).index(lang) for *_, lang in rows])
    pairs = list(zip(vectors.buckets.tolist(), vectors.values.tolist(), strict=True))
    examples = [
        dict(pairs[start:end])
        for start, end in zip(vectors.bounds, vectors.bounds[1:], strict=False)
    ]
    z = {
        (bucket, target): 0.0
        for example, target in zip(examples, targets, strict=True)
        for bucket in example
    }
    n = dict(z)

    def compute_weight(key: tuple) -> float:
        thresholded_z = math.copysign(
            max(abs(z.get(key, 0)) - ftrl.l1, 0), z.get(key, 0)
        )
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(n.get(key, 0))) / ftrl.alpha + ftrl.l2
        )

    for example, target in zip(examples, targets, strict=True):
        exp_logits = [
            math.exp(
                sum(
                    x * compute_weight((bucket, label)) for bucket, x in example.items()
                )
            )
            for label in range(3)
        ]
        for key in [key for key in z if key[0] in example]:
            gradient = example[key[0]] * (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == target)
            )
            z[key] += gradient - (
                math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
            ) / ftrl.alpha * compute_weight(key)
            n[key] += gradient**2

    state = FtrlState(3).widened(FtrlState(3).keys_of(vectors, targets))
    ftrl.learn(state, vectors, targets)
    actual = list(ftrl.weights(state).dense_rows())
    assert [actual[label][bucket] for bucket, label in z] == pytest.approx(
        list(map(compute_weight, z)), abs=1e-5
    )


def test_learns_300_languages_with_sparse_weights(spark):
    syllables = [
        random.Random(n).sample([a + b for a in "bdfgklmnprstvz" for b in "aeiouy"], 5)
        for n in range(300)
    ]
    docs = create_local_df(
        spark,
        [
            (n, random_text(n, 12, syllables[n % 300]), f"x{n % 300}")
            for n in range(1200)
        ],
        SCHEMA,
    )
    model = LanguageModel.fit(docs.where("doc_id < 900"))
    assert len(model.languages) == 300 and len(model.weights.values) < 300 * 200
    assert (
        identify_language(docs.where("doc_id >= 900"), model)
        .where("lang_pred != lang")
        .count()
        <= 3
    )


def test_ties_resolve_to_first_language():
    prediction = LanguageModel(
        ["aa", "bb"], NGRAMS, Ftrl().weights(FtrlState(2)), 1.0
    ).predict(pa.array(["text"]))
    assert pa.table(prediction).to_pylist() == [{"lang_pred": "aa", "score": 0.5}]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 4))
    targets = (softmax(logits).cumsum(axis=1) < rng.random((len(logits), 1))).sum(
        axis=1
    )
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.06)
