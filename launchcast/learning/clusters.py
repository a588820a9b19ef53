"""K-means clustering of games by their tag vectors, and summary tables for the clusters."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from launchcast.concurrency import run_concurrently
from launchcast.functions.arrays import null_to_empty_array
from launchcast.functions.columns import array_literal
from launchcast.functions.labels import cluster_name, format_success_label
from launchcast.learning.batches import repartition_deterministically, fit_task_count
from launchcast.learning.terms import (
    TAG_VECTORS_WORTH_A_TASK,
    TagVectors,
    sparse_entries,
)
from launchcast.operators.cleaning import labelled
from launchcast.operators.rates import rate_by
from launchcast.operators.records import top_per_key
from launchcast.operators.reshape import melt
from launchcast.operators.sampling import SEED
from launchcast.sources.tables import create_local_df

N_CLUSTERS = 6
N_STARTS = 10
MAX_ITERATIONS = 300

# With MLlib's default of 2 initialisation steps, most runs on sparse tag vectors merge two distinct clusters.
SEEDING_STEPS = 5
MIN_SEEDING_ROWS = 200

# MLlib caches a copy of the vectors for each concurrent run. Copies that spill are reread from disk in every pass.
MAX_CACHED_VECTORS_PER_CORE = 1_000_000


def cluster_games(
    vectors: TagVectors,
    n_clusters: int = N_CLUSTERS,
    n_starts: int = N_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the games using the best of ``n_starts`` k-means runs.

    Return ``appid``, ``cluster_id`` and ``squared_distance`` to the centroid. Clusters are numbered by descending size.
    """
    if not vectors.vocabulary.n_games:
        return create_local_df(
            vectors.games.sparkSession,
            [],
            "appid bigint, cluster_id int, squared_distance double",
        )
    assignments, means = _fit_best_clustering(vectors, n_clusters, n_starts, seed)
    squared_distance = _squared_distance(
        sparse_entries("vector"), col("mean"), col("mean_square")
    )
    # Broadcast the centroids, as there is only one row per cluster.
    return assignments.join(broadcast(means), "centre").select(
        "appid", "cluster_id", squared_distance.alias("squared_distance")
    )


def cluster_means(vectors: TagVectors) -> list[list[float]]:
    """Return the centroids of the clusters from :func:`cluster_games`, ordered by ``cluster_id``."""
    if not vectors.vocabulary.n_games:
        return []
    _, means = _fit_best_clustering(vectors, N_CLUSTERS, N_STARTS, SEED)
    return [mean for _, mean in sorted(means.select("cluster_id", "mean").collect())]


def nearest_cluster(
    entries: Column, means: Sequence[Sequence[float]]
) -> dict[str, Column]:
    """Return ``cluster_id`` and ``squared_distance`` columns for the centroid nearest to a vector's ``entries``."""
    clusters = [{"mean": mean, "square": math.sumprod(mean, mean)} for mean in means]

    def score(cluster: Column, cluster_id: Column) -> Column:
        distance = _squared_distance(entries, cluster["mean"], cluster["square"])
        return struct(
            distance.alias("squared_distance"), cluster_id.alias("cluster_id")
        )

    nearest = array_min(
        transform(
            array_literal(clusters, "struct<mean: array<double>, square: double>"),
            score,
        )
    )
    return {name: nearest[name] for name in ("cluster_id", "squared_distance")}


def build_landscape_table(games: DataFrame) -> DataFrame:
    """Build the game map table from games with a ``name``, label, cluster and map coordinates."""
    name = cluster_name(col("cluster_id")).alias("cluster_name")
    success_label = format_success_label(col("is_successful")).alias("success_label")
    return games.select(
        "appid",
        "name",
        "cluster_id",
        name,
        "map_x",
        "map_y",
        "is_successful",
        success_label,
    )


def success_rates(clustered: DataFrame) -> DataFrame:
    """Return the count and success rate of labelled games per cluster, omitting clusters that have none."""
    name = cluster_name(col("cluster_id")).alias("cluster_name")
    return rate_by(labelled(clustered), "cluster_id").select(
        "cluster_id", name, "n_games", "success_rate"
    )


def summarize_clusters(clustered: DataFrame, ranked_tags: DataFrame) -> DataFrame:
    """Return one row per cluster with its game counts, success rate, mean topic shares and :func:`top_tags` array."""
    topics = _topic_columns(clustered)
    tags = ranked_tags.groupBy("cluster_id").agg(
        sort_array(collect_list(struct("rank", "tag"))).alias("ranked")
    )
    stats = clustered.groupBy("cluster_id").agg(
        cluster_name(col("cluster_id")).alias("cluster_name"),
        count("*").alias("n_games"),
        count("is_successful").alias("n_labelled"),
        count(topics[0]).alias("n_described"),
        avg("is_successful").alias("success_rate"),
        when(count(topics[0]) > 0, array(*map(avg, topics))).alias("topic_shares"),
    )
    tag_array = null_to_empty_array(col("ranked.tag")).alias("top_tags")
    return stats.join(tags, "cluster_id", "left").select(
        *stats.columns[:-1], tag_array, "topic_shares"
    )


def top_tags(clustered: DataFrame, top: int = 10) -> DataFrame:
    """Return the most frequent ``terms`` per ``cluster_id``, along with the cluster size."""
    counts = (
        clustered.select("cluster_id", explode("terms").alias("tag"))
        .groupBy("cluster_id", "tag")
        .count()
    )
    sizes = clustered.groupBy("cluster_id").agg(count("*").alias("cluster_games"))
    return (
        top_per_key(counts, ["cluster_id"], [desc("count"), "tag"], top)
        .join(sizes, "cluster_id")
        .select(
            "cluster_id",
            "rank",
            "tag",
            col("count").alias("n_occurrences"),
            "cluster_games",
        )
    )


def topic_profile(structure: DataFrame) -> DataFrame:
    """Return the mean share of each topic per cluster, excluding games without topic shares."""
    topics = _topic_columns(structure)
    shares = melt(structure.dropna(subset=topics), ["cluster_id"], topics)
    return shares.groupBy("cluster_id", col("position").alias("topic")).agg(
        count("*").alias("n_games"), avg("value").alias("mean_share")
    )


def _topic_columns(structure: DataFrame) -> list[str]:
    return [name for name in structure.columns if name.startswith("topic_")]


def _fit_best_clustering(
    vectors: TagVectors, n_clusters: int, n_starts: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run k-means ``n_starts`` times and keep the model with the lowest training cost.

    Return the games with their assigned ``centre``, and each centre's ``cluster_id``, ``mean`` and squared norm.
    """
    weighted_vectors = _deduplicate_vectors(vectors)

    def fit_kmeans(run_index: int) -> KMeansModel:
        settings = {
            "k": n_clusters,
            "maxIter": MAX_ITERATIONS,
            "initSteps": SEEDING_STEPS,
            "seed": seed + run_index,
        }
        # The block solver, which MLlib may select automatically, fails with fewer distinct vectors than clusters.
        k_means = KMeans(
            featuresCol="vector",
            weightCol="n_games",
            predictionCol="centre",
            solver="row",
            **settings,
        )
        return k_means.fit(weighted_vectors)

    spark = vectors.games.sparkSession
    max_concurrent = (
        MAX_CACHED_VECTORS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // vectors.vocabulary.n_games
    )
    models = run_concurrently(
        spark, [partial(fit_kmeans, i) for i in range(n_starts)], max(1, max_concurrent)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    by_size = Window.orderBy(desc("n_games"), "first_appid")
    means = (
        best_model.transform(weighted_vectors)
        .groupBy("centre")
        .agg(
            F.round(F.sum("n_games")).alias("n_games"),
            F.min("appid").alias("first_appid"),
            vector_to_array(Summarizer.mean(col("vector"), col("n_games"))).alias(
                "mean"
            ),
        )
        .withColumns(
            {
                "cluster_id": row_number().over(by_size) - 1,
                "mean_square": _sum_of_squares(col("mean")),
            }
        )
    )
    return best_model.transform(vectors.games), means


def _deduplicate_vectors(vectors: TagVectors) -> DataFrame:
    """Deduplicate on ``vector`` and weight each row by ``n_games``, so that training passes do not scan duplicates.

    MLlib's initialisation ignores weights and could miss a very frequent vector. Vectors with above-average frequency
    are therefore split across several rows, which adds no more rows than there are distinct vectors.
    """
    n_games = col("n_games")
    n_distinct = vectors.games.select(count_distinct(xxhash64("vector"))).first()[0]
    n_rows = least(
        n_games,
        ceil(n_games / vectors.vocabulary.n_games * max(n_distinct, MIN_SEEDING_ROWS)),
    )
    distinct = vectors.games.groupBy("vector").agg(
        F.min("appid").alias("appid"), count("*").alias("n_games")
    )
    rows = distinct.withColumn("copy", explode(sequence(lit(1), n_rows))).withColumn(
        "n_games", n_games / n_rows
    )
    return repartition_deterministically(
        rows, fit_task_count(n_distinct, TAG_VECTORS_WORTH_A_TASK), ("appid", "copy")
    )


def _squared_distance(entries: Column, mean: Column, mean_square: Column) -> Column:
    def add_entry(acc: Column, entry: Column) -> Column:
        return acc + entry["value"] * (entry["value"] - 2 * mean[entry["position"]])

    return greatest(aggregate(entries, mean_square, add_entry), lit(0.0))


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)
