"""Approximate k-nearest-neighbour search over tag vectors, with a per-iteration cost linear in the catalog size.

Games with identical vectors are first deduplicated into a single point. Each iteration assigns every point a few
blocking keys, sorts by key, and splits the result into fixed-size blocks. A task searches one block and returns only
each point's top k. Two strategies alternate: a sweep blocks on terms freshly sampled by weight, and a refinement
blocks on the current neighbours, so that neighbours of neighbours are compared.

Later iterations search only around points whose neighbour lists changed recently, and return only edges that improve a
list. They continue until recall, measured against a brute-force search for a sample of games, reaches the target.
Larger or less clustered catalogs need more iterations. An exact result takes one more, over every pair of blocks.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    rint,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from launchcast.concurrency import run_concurrently
from launchcast.functions.columns import explode_rows, array_literal
from launchcast.learning.batches import tasks_for_cluster
from launchcast.learning.terms import TagVectors, sparse_entries
from launchcast.operators.ordering import add_running_totals
from launchcast.operators.records import salted_lookup_join, top_per_key, filter_by_keys
from launchcast.operators.sampling import SEED
from launchcast.sources.storage import materialize

N_NEIGHBORS = 15
TARGET_RECALL = 0.96
EARLY_STOPPING_PATIENCE = 4
N_PROBES = 400

# A point becomes inactive once its neighbours are unchanged for this many iterations, unless recall rose too little.
CONVERGENCE_PASSES = 2
MIN_RECALL_IMPROVEMENT = 0.01

BLOCK_SIZE = 2048
BLOCKS_PER_POINT = 5
MIN_POINTS_PER_TASK = 400

# n_games is the number of games that share the neighbour's vector.
_EDGE_SCHEMA = "point bigint, neighbor bigint, distance double, n_games bigint"

# Weights are quantized to multiples of this step. Distances change by less than 1e-6, and all products and sums become
# exact, so a pair has an identical distance in every block.
_QUANTIZATION_STEP = 2.0**-25

# Each vector entry is packed into one integer: the quantized weight in this many low bits, the position in the rest.
_WEIGHT_BITS = 32

# Terms shared by more than this fraction of pairs use a dense matrix product. Rarer terms use an inverted index.
_DENSITY_THRESHOLD = 1 / 256

# Number of distances computed per chunk, small enough to fit in the CPU cache.
_PAIRS_PER_STEP = 2**17

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighborGraph:
    """A k-nearest-neighbour graph over the distinct tag vectors.

    ``games`` maps each ``appid`` to the ``key`` of its vector. ``points`` has the ``key``, an id ``point`` and the
    vector's ``entries``. ``edges`` has ``point``, ``neighbor`` and ``distance``.
    """

    games: DataFrame
    points: DataFrame
    edges: DataFrame
    n_points: int
    n_neighbors: int

    @classmethod
    def build(
        cls,
        vectors: TagVectors,
        n_neighbors: int = N_NEIGHBORS,
        seed: int = SEED,
        block_size: int = BLOCK_SIZE,
        target_recall: float = TARGET_RECALL,
    ) -> Self:
        """Build the graph, iterating until recall on the probe sample reaches ``target_recall``.

        A target of 1 gives the exact result, at a cost quadratic in the catalog size. The search also falls back to
        the exact method if recall has not improved for ``EARLY_STOPPING_PATIENCE`` iterations.
        """
        entries = sparse_entries("vector")
        keyed = vectors.games.select(
            "appid", entries.alias("entries"), md5(entries.cast("string")).alias("key")
        )
        deduplicated = keyed.groupBy("key", "entries").agg(
            F.min("appid").alias("point"), count("*").alias("n_games")
        )
        points = materialize(deduplicated)
        games = keyed.select("appid", "key")
        n_points, origin = points.select(
            count("*"), F.min(when(size("entries") == 0, col("point")))
        ).first()
        initial_points = points.withColumns({"reach": lit(math.inf), "asks": lit(True)})
        search = _NeighborSearch(
            initial_points,
            n_points,
            origin,
            len(vectors.vocabulary.terms),
            n_neighbors,
            block_size,
        )

        initial_jobs = [
            lambda: search.probe(games, seed),
            lambda: search.best_of(search.sweep(seed), 0),
        ]
        probes, edges = run_concurrently(points.sparkSession, initial_jobs)
        recalls = [probes.recall(edges)]
        while (
            recalls[-1] < target_recall < 1
            and _recall_improvement(recalls, EARLY_STOPPING_PATIENCE) > 0
        ):
            iteration = len(recalls)
            log.info("Neighbour recall after pass %d: %.3f", iteration, recalls[-1])
            changed_since = (
                iteration - CONVERGENCE_PASSES
                if _recall_improvement(recalls, CONVERGENCE_PASSES)
                >= MIN_RECALL_IMPROVEMENT
                else 0
            )
            incremental_search = search.around_changes(edges, changed_since)
            new_edges = (
                incremental_search.refine(edges)
                if iteration % 2 == 0
                else incremental_search.sweep(seed + iteration)
            )
            edges = search.best_of(new_edges, iteration, edges)
            recalls.append(probes.recall(edges))
        log.info(
            "The neighbour search ended after %d passes at a recall of %.3f",
            len(recalls),
            recalls[-1],
        )
        if recalls[-1] < target_recall < 1:
            log.warning(
                "The neighbour search stalled, and is finished exactly. A larger block size may be faster."
            )
        if recalls[-1] < target_recall or target_recall >= 1:
            edges = search.best_of(
                search.around_changes(edges, 0).exhaust(), len(recalls), edges
            )
        return cls(
            games,
            points,
            edges.select("point", "neighbor", "distance"),
            n_points,
            n_neighbors,
        )

    def nearest_games(self) -> DataFrame:
        """Return ``appid``, ``rank``, ``neighbor_appid`` and ``distance``. Games with the same vector rank first."""
        # All games of a point share one neighbour list and each filters itself out, so keep one extra entry.
        list_size = self.n_neighbors + 1
        point_ids = self.points.select("key", "point")
        members = (
            top_per_key(self.games, ["key"], ["appid"], list_size)
            .groupBy("key")
            .agg(collect_list("appid").alias("members"))
            .join(point_ids, "key")
            .select(col("point").alias("neighbor"), "members")
        )
        self_edges = point_ids.select(
            "point", col("point").alias("neighbor"), lit(0.0).alias("distance")
        )
        sorted_neighbors = sort_array(
            collect_list(struct("distance", "neighbor_appid"))
        )
        nearest = (
            salted_lookup_join(
                self.edges.unionByName(self_edges),
                members,
                "neighbor",
                spread_by="point",
            )
            .select("point", "distance", explode("members").alias("neighbor_appid"))
            .groupBy("point")
            .agg(F.slice(sorted_neighbors, 1, list_size).alias("nearest"))
        )
        other_games = F.slice(
            F.filter("nearest", lambda game: game["neighbor_appid"] != col("appid")),
            1,
            list_size - 1,
        )
        return (
            self.per_game(nearest)
            .select("appid", posexplode(other_games).alias("index", "other"))
            .select(
                "appid",
                (col("index") + 1).alias("rank"),
                "other.neighbor_appid",
                "other.distance",
            )
        )

    def per_game(self, per_point: DataFrame) -> DataFrame:
        """Join per-point rows back to the games that share each point."""
        keyed = per_point.join(self.points.select("key", "point"), "point").drop(
            "point"
        )
        return salted_lookup_join(self.games, keyed, "key", spread_by="appid").drop(
            "key"
        )


def _recall_improvement(recalls: list[float], n_iterations: int) -> float:
    return (
        recalls[-1] - recalls[-1 - n_iterations]
        if len(recalls) > n_iterations
        else math.inf
    )


@dataclass(frozen=True)
class _RecallProbes:
    """A random sample of games, as ``(point, n_games)`` pairs, and the ground-truth edges of their points."""

    games: list[tuple[int, int]]
    true_edges: list[Row]
    n_neighbors: int

    def recall(self, edges: DataFrame) -> float:
        """Compute recall on the probe games. A hit is a neighbour no farther than the farthest true neighbour."""
        probe_points = array_literal({point for point, _ in self.games}, "bigint")
        found_edges = edges.filter(array_contains(probe_points, col("point"))).collect()
        distance_lists = list(
            zip(
                self._distances(self.true_edges),
                self._distances(found_edges),
                strict=True,
            )
        )
        n_expected = sum(len(expected) for expected, _ in distance_lists)
        return (
            sum(
                distance <= expected[-1]
                for expected, found in distance_lists
                for distance in found
            )
            / n_expected
            if n_expected
            else 1.0
        )

    def _distances(self, edges: list[Row]) -> Iterator[list[float]]:
        """Yield each probe game's sorted distances to its nearest other games according to ``edges``."""
        distances_by_point = defaultdict(list)
        for edge in edges:
            distances_by_point[edge.point] += [edge.distance] * min(
                edge.n_games, self.n_neighbors
            )
        for point, n_games in self.games:
            yield sorted(
                [0.0] * min(n_games - 1, self.n_neighbors) + distances_by_point[point]
            )[: self.n_neighbors]


@dataclass(frozen=True)
class _NeighborSearch:
    """State of the neighbour search. ``origin`` is the id of the zero vector, if any game has no vocabulary term.

    Two points are compared only if at least one is active (``asks``). A point accepts only neighbours strictly within
    its search radius (``reach``).
    """

    points: DataFrame
    n_points: int
    origin: int | None
    n_terms: int
    n_neighbors: int
    block_size: int
    all_ask: bool = True

    def best_of(
        self,
        new_edges: DataFrame,
        iteration: int,
        ranked_edges: DataFrame | None = None,
    ) -> DataFrame:
        """Merge new and existing edges and materialize the top k per point, each with its earliest ``found_in``."""
        edges = new_edges.withColumn("found_in", lit(iteration))
        if ranked_edges is not None:
            edges = edges.unionByName(ranked_edges.drop("rank"))
        candidates = (
            edges.repartition("point")
            .groupBy(*new_edges.columns)
            .agg(F.min("found_in").alias("found_in"))
        )
        return materialize(
            top_per_key(
                candidates, ["point"], ["distance", "neighbor"], self.n_neighbors
            )
        )

    def around_changes(self, ranked_edges: DataFrame, changed_since: int) -> Self:
        """Return an incremental search for edges that improve on ``ranked_edges``.

        A point stays active if its neighbour list is incomplete or changed in iteration ``changed_since`` or later.
        """
        point_state = ranked_edges.groupBy("point").agg(
            F.max(when(col("rank") == self.n_neighbors, col("distance"))).alias(
                "reach"
            ),
            (
                (F.max("found_in") >= changed_since) | (count("*") < self.n_neighbors)
            ).alias("asks"),
        )
        points = self.points.drop("reach", "asks").join(point_state, "point", "left")
        return replace(
            self,
            points=points.fillna({"reach": math.inf, "asks": True}),
            all_ask=changed_since <= 0,
        )

    def sweep(self, seed: int) -> DataFrame:
        """Search with sampled terms as blocking keys. Sorting by the remaining terms keeps similar points adjacent."""
        blocking_keys = (
            self.points.select("point", _weighted_term_permutation(seed).alias("terms"))
            .withColumn("heading", explode(F.slice("terms", 1, BLOCKS_PER_POINT)))
            .withColumn("terms", array_remove("terms", col("heading")))
        )
        return self._search_blocks(blocking_keys, ["heading", "terms", "point"])

    def refine(self, ranked_edges: DataFrame) -> DataFrame:
        """Search blocks that group each point with its nearest neighbours and reverse nearest neighbours."""
        endpoints = [col("point"), col("neighbor")]
        endpoint_pairs = explode_rows(
            {"heading": key, "point": point} for key in endpoints for point in endpoints
        )
        blocking_keys = (
            ranked_edges.filter(col("rank") <= BLOCKS_PER_POINT)
            .select(endpoint_pairs)
            .distinct()
        )
        return self._search_blocks(blocking_keys, ["heading", "point"])

    def exhaust(self) -> DataFrame:
        """Run an exact search: hash the points into buckets of about ``block_size`` and search every bucket pair."""
        n_buckets = max(1, math.ceil(self.n_points / self.block_size))
        bucket = pmod(xxhash64("point"), n_buckets)
        other_bucket = col("other")
        replicated = _pack_points(self.points).withColumn(
            "other", explode(sequence(lit(0), lit(n_buckets - 1)))
        )
        block_id = least(bucket, other_bucket) * n_buckets + greatest(
            bucket, other_bucket
        )
        return self._search_seats(
            replicated.withColumns({"block": block_id, "asks": bucket <= other_bucket}),
            self.n_points * n_buckets,
        )

    def probe(self, games: DataFrame, seed: int) -> _RecallProbes:
        """Sample up to ``N_PROBES`` games and find their exact neighbours by brute force."""
        n_terms = self.n_terms
        n_neighbors = self.n_neighbors
        sample = games.orderBy(xxhash64("appid", lit(seed)), "appid").limit(N_PROBES)
        sample = _pack_points(self.points.join(broadcast(sample), "key")).toArrow()
        queries = _unpack_points(sample)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbors(
                    queries, _unpack_points(batch), n_terms, n_neighbors
                ).to_batches()

        true_edges = top_per_key(
            _pack_points(self.points).mapInArrow(search_partition, _EDGE_SCHEMA),
            ["point"],
            ["distance"],
            n_neighbors,
        )
        probe_games = zip(
            sample["point"].to_pylist(), sample["n_games"].to_pylist(), strict=True
        )
        return _RecallProbes(list(probe_games), true_edges.collect(), n_neighbors)

    def _search_blocks(
        self, blocking_keys: DataFrame, order_by: list[str]
    ) -> DataFrame:
        """Assign points to blocks and search each block. Only ids are sorted; vectors are joined in afterwards."""
        if not self.all_ask:
            active_keys = (
                blocking_keys.join(self.points.filter("asks"), "point", "left_semi")
                .select("heading")
                .distinct()
            )
            blocking_keys = filter_by_keys(blocking_keys, materialize(active_keys))
        numbered = add_running_totals(blocking_keys, [], order_by, {"place": lit(1)})
        balanced_size = col("total_place") / ceil(col("total_place") / self.block_size)
        assignments = numbered.select(
            floor((col("place") - 1) / balanced_size).alias("block"), "point"
        )
        if self.origin is not None:
            # Add the zero vector to every block: it shares no term with any point, but is closer than most points are.
            assignments = assignments.union(
                assignments.select("block", lit(self.origin)).distinct()
            )
        return self._search_seats(
            assignments.join(_pack_points(self.points), "point"), self.n_points
        )

    def _search_seats(self, assignments: DataFrame, n_rows: int) -> DataFrame:
        n_terms = self.n_terms
        n_neighbors = self.n_neighbors

        def search_block(block: pa.Table) -> pa.Table:
            points = _unpack_points(block)
            active = points.only(points.asks)
            inactive = points.only(~points.asks)
            search_pairs = (active, points), (inactive, active)
            return pa.concat_tables(
                [
                    _find_nearest_neighbors(*pair, n_terms, n_neighbors)
                    for pair in search_pairs
                ]
            )

        n_tasks = tasks_for_cluster(
            assignments.sparkSession, n_rows, MIN_POINTS_PER_TASK
        )
        return (
            assignments.repartition(n_tasks, "block")
            .groupBy("block")
            .applyInArrow(search_block, _EDGE_SCHEMA)
        )


def _weighted_term_permutation(seed: int) -> Column:
    """Sample a point's terms without replacement by squared weight. All points share each term's random value."""

    def sampling_key(entry: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(entry["position"], lit(seed)), 11) + 1
        ) * 2.0**-53
        return struct(
            (-F.log(uniform) / entry["value"] ** 2).alias("time"),
            entry["position"].alias("term"),
        )

    return sort_array(transform("entries", sampling_key))["term"]


class _Points(NamedTuple):
    """Points sorted by id, with their vectors as a sparse COO matrix of ``rows``, ``terms`` and ``weights``."""

    ids: np.ndarray
    n_games: np.ndarray
    reach: np.ndarray
    asks: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def only(self, mask: np.ndarray) -> Self:
        """Return the points selected by the boolean ``mask``."""
        entry_mask = mask[self.rows]
        new_rows = np.cumsum(mask) - 1
        columns = [
            column[mask] for column in (self.ids, self.n_games, self.reach, self.asks)
        ]
        return type(self)(
            *columns,
            new_rows[self.rows[entry_mask]],
            self.terms[entry_mask],
            self.weights[entry_mask],
        )

    def squares(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return np.bincount(self.rows, self.weights**2, len(self.ids))

    def matrix(self, term_mask: np.ndarray) -> np.ndarray:
        """Return a dense weight matrix with one row per vector and one column per selected term."""
        entry_mask = term_mask[self.terms]
        matrix = np.zeros((len(self.ids), term_mask.sum()))
        matrix[
            self.rows[entry_mask], (np.cumsum(term_mask) - 1)[self.terms[entry_mask]]
        ] = self.weights[entry_mask]
        return matrix


def _pack_points(points: DataFrame) -> DataFrame:
    """Prepare points for the shuffle by packing each vector entry into one integer and dropping ``key``."""

    def pack_entry(entry: Column) -> Column:
        weight = rint(entry["value"] / _QUANTIZATION_STEP).cast("bigint")
        return shiftleft(entry["position"].cast("bigint"), _WEIGHT_BITS) + weight

    return points.withColumn("entries", transform("entries", pack_entry)).drop("key")


def _unpack_points(points: pa.Table | pa.RecordBatch) -> _Points:
    """Deduplicate and decode the output of :func:`_pack_points`."""
    points = points.take(np.unique(points["point"].to_numpy(), return_index=True)[1])
    rows, entries = (
        np.asarray(extract(points["entries"]))
        for extract in (pc.list_parent_indices, pc.list_flatten)
    )
    columns = [
        np.asarray(points[name]) for name in ("point", "n_games", "reach", "asks")
    ]
    return _Points(
        *columns,
        rows,
        entries >> _WEIGHT_BITS,
        (entries & (2**_WEIGHT_BITS - 1)) * _QUANTIZATION_STEP,
    )


def _find_nearest_neighbors(
    queries: _Points, candidates: _Points, n_terms: int, k: int
) -> pa.Table:
    """Return edges from each query point to its ``k`` nearest candidates within its search radius, excluding itself."""
    query_sq_norms = queries.squares()
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    # Pad the bound so that rounding cannot drop a match. The final filter uses the actual distances.
    bounds = queries.reach**2 - query_sq_norms + _QUANTIZATION_STEP
    self_columns = np.searchsorted(candidates.ids[:-1], queries.ids)
    for rows, partial_sq_dists in _partial_squared_distances(
        queries, candidates, n_terms
    ):
        has_self_match = candidates.ids[self_columns[rows]] == queries.ids[rows]
        partial_sq_dists[has_self_match, self_columns[rows[has_self_match]]] = np.inf
        is_near = partial_sq_dists < bounds[rows, None]
        if (
            rows_over_limit := np.flatnonzero(is_near.sum(axis=1, dtype=np.int32) > k)
        ).size:
            is_near[rows_over_limit] = False
            is_near[
                rows_over_limit[:, None],
                np.argpartition(partial_sq_dists[rows_over_limit], k - 1, axis=1)[
                    :, :k
                ],
            ] = True
        row, column = np.divmod(np.flatnonzero(is_near), len(candidates.ids))
        matches.append((rows[row], column, partial_sq_dists[row, column]))
    rows, columns, partial_sq_dists = map(np.concatenate, zip(*matches, strict=True))
    distances = np.sqrt(partial_sq_dists + query_sq_norms[rows])
    edges = [
        queries.ids[rows],
        candidates.ids[columns],
        distances,
        candidates.n_games[columns],
    ]
    return pa.table(edges, ["point", "neighbor", "distance", "n_games"]).filter(
        distances < queries.reach[rows]
    )


def _partial_squared_distances(
    queries: _Points, candidates: _Points, n_terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of query row indices with their squared distances to ``candidates``, minus squared query norms."""
    if not (n_pairs := len(queries.ids) * len(candidates.ids)):
        return
    query_counts, candidate_counts = (
        np.bincount(points.terms, minlength=n_terms) for points in (queries, candidates)
    )
    is_dense = query_counts * candidate_counts > _DENSITY_THRESHOLD * n_pairs
    left = np.column_stack([-2 * queries.matrix(is_dense), np.ones(len(queries.ids))])
    right = np.vstack([candidates.matrix(is_dense).T, candidates.squares()])

    term_order = np.argsort(candidates.terms)
    term_offsets = np.cumsum(candidate_counts) - candidate_counts
    posting_rows = candidates.rows[term_order]
    posting_weights = candidates.weights[term_order]
    rare_entries = np.flatnonzero(~is_dense[queries.terms])
    rare_rows = queries.rows[rare_entries]
    chunk_size = max(1, _PAIRS_PER_STEP // len(candidates.ids))
    for start in range(0, len(left), chunk_size):
        partial_sq_dists = left[start : start + chunk_size] @ right
        chunk_entries = rare_entries[
            slice(*np.searchsorted(rare_rows, [start, start + chunk_size]))
        ]
        n_postings = candidate_counts[terms := queries.terms[chunk_entries]]
        posting_indices = np.repeat(
            term_offsets[terms] - (np.cumsum(n_postings) - n_postings), n_postings
        ) + np.arange(n_postings.sum())
        flat_indices = np.repeat(
            (queries.rows[chunk_entries] - start) * len(candidates.ids), n_postings
        ) + posting_rows.take(posting_indices)
        np.add.at(
            partial_sq_dists.reshape(-1),
            flat_indices,
            np.repeat(-2 * queries.weights[chunk_entries], n_postings)
            * posting_weights.take(posting_indices),
        )
        yield np.arange(start, start + len(partial_sq_dists)), partial_sq_dists
