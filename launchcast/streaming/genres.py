"""Incremental updates of per-genre success rates as new review counts change game labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, isnull, lit, struct
from pyspark.sql.types import StructType

from launchcast.functions.columns import alias_columns
from launchcast.functions.numbers import indicator
from launchcast.operators.cleaning import compute_review_outcomes
from launchcast.operators.records import current_records, filter_by_keys
from launchcast.plans.inputs import load_catalog
from launchcast.sources.storage import temporarily_stored
from launchcast.sources.tables import stream_table
from launchcast.sources.workspace import Workspace
from launchcast.streaming.runner import foreach_batch_writer, run

GAME_GENRES = "game_genres"
GAME_LABELS = "game_labels"
GENRE_SUCCESS = "genre_success"
COUNT_COLUMNS = ("n_games", "n_successful", "n_unlabelled")

_LABELS_SCHEMA = (
    "appid bigint, fetched_at timestamp, fetch_id bigint, is_successful int"
)
_RATES_SCHEMA = "genre string, n_games bigint, n_successful bigint, n_unlabelled bigint, success_rate double"


def stream_genre_success(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each genre's success rate based on the latest statistics record per game.

    Each micro-batch retracts its games' previous contributions and adds the new ones, avoiding a full recomputation.
    The game-to-genre mapping is snapshotted on the first run, so retractions match what was originally added.
    """
    workspace = Workspace.open(spark, out_dir, "genre-success")
    if not workspace.has(GAME_GENRES):
        workspace.write(GAME_GENRES, load_catalog(spark, data_dir, "genres"))
    genres_df = workspace.read(GAME_GENRES)
    labels_table = workspace.keyed_table(
        GAME_LABELS, StructType.fromDDL(_LABELS_SCHEMA), "appid"
    )
    rates_table = workspace.keyed_table(
        GENRE_SUCCESS, StructType.fromDDL(_RATES_SCHEMA), "genre"
    )

    def merge_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_keys = batch_df.select("appid")
        with temporarily_stored(
            get_label_changes(
                labels_table.read(before=batch_id, keys=batch_keys), batch_df
            )
        ) as changes_df:
            changes_with_genres = changes_df.join(
                filter_by_keys(genres_df, batch_keys), "appid"
            )
            rates_table.merge(
                batch_id,
                compute_updated_rates(
                    rates_table.read(before=batch_id), changes_with_genres
                ),
            )
            labels_table.merge(batch_id, changes_df.select("appid", "new.*"))

    outcomes_df = compute_review_outcomes(
        stream_table(spark, data_dir, "game_stats"), "fetched_at", "fetch_id"
    )
    writer = foreach_batch_writer(
        outcomes_df.select(*labels_table.schema.names),
        merge_batch,
        reduce=current_records,
    )
    run(writer, workspace, GENRE_SUCCESS, every)
    return rates_table.read()


def get_label_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the ``new`` and ``old`` records of games with a newer incoming record. ``old`` is null for new games."""
    record = struct("fetched_at", "fetch_id", "is_successful")
    old_df = existing_df.select("appid", record.alias("old"))
    new_df = incoming_df.select("appid", record.alias("new"))
    return new_df.join(old_df, "appid", "left").filter(
        isnull("old") | (col("new") > col("old"))
    )


def compute_updated_rates(rates_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the updated counts and success rate for each affected genre.

    ``changes_df`` is the output of :func:`get_label_changes` joined with each game's ``genres``.
    """

    def build_count_indicators(record: Column) -> list[Column]:
        is_present = record.isNotNull()
        label = record["is_successful"]
        return [
            indicator(is_present),
            indicator(label == 1),
            indicator(is_present & label.isNull()),
        ]

    contributions = zip(
        COUNT_COLUMNS,
        build_count_indicators(col("new")),
        build_count_indicators(col("old")),
        strict=True,
    )
    deltas_df = changes_df.select(
        explode("genres").alias("genre"),
        *alias_columns({name: new - old for name, new, old in contributions})
    )
    return (
        deltas_df.withColumn("touched", lit(True))
        .unionByName(rates_df.drop("success_rate"), allowMissingColumns=True)
        .groupBy("genre")
        .agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            bool_or("touched").alias("touched")
        )
        .filter("touched")
        .withColumn("success_rate", col("n_successful") / col("n_games"))
    )
