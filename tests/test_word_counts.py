"""Tests that vocabulary selection and word counting share a single tokenization pass over the descriptions."""

from pyspark.sql.functions import udf

from launchcast.functions.text import letter_words
from launchcast.learning import terms
from launchcast.sources.tables import create_local_df


def test_each_description_is_tokenized_once(spark, monkeypatch):
    rows = [
        (1, "The fox, the FOX and a hen"),
        (2, "hen owl fox"),
        (3, "42"),
        (4, ""),
        (5, None),
    ]
    games_df = create_local_df(spark, rows, "appid bigint, short_description string")
    n_tokenized = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: n_tokenized.add(1) or text)
    monkeypatch.setattr(
        terms, "letter_words", lambda text: letter_words(counting_udf(text))
    )

    word_counts = terms.WordCounts.fit(
        games_df, create_local_df(spark, [("the",), ("and",)], "word string")
    )
    assert word_counts.terms == ["fox", "hen", "owl"]
    actual = {appid: dict(counts) for appid, counts in word_counts.games.collect()}
    assert actual == {1: {0: 2, 1: 1}, 2: {0: 1, 1: 1, 2: 1}, 3: {}}
    assert n_tokenized.value == 3
