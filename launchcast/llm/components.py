"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020).

Each round replaces every node with a leader from its component, and no edges remain after a logarithmic number of
rounds. Each task first contracts a large partition of the edges locally, so most graphs converge in very few rounds.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, pmod, struct, xxhash64

from launchcast.learning.batches import task_count, uniform_draws
from launchcast.llm.corpus import checkpoint
from launchcast.llm.skew import salted_join
from launchcast.sources.tables import create_local_df

LINKS_PER_TASK = 1_000_000

_LEADER_CANDIDATE_SCHEMA = "node bigint, leader bigint, priority double"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``.

    Each edge must connect two different ``bigint`` nodes, ``a`` and ``b``. A component is identified by one of its
    nodes; which one depends on the partitioning.
    """
    leaders_by_round = []
    while n_edges := (edges := checkpoint(edges.select("a", "b"))).count():
        bucketed_edges = edges.withColumn(
            "share", pmod(xxhash64("a", "b"), task_count(n_edges, LINKS_PER_TASK))
        )
        candidates = bucketed_edges.groupBy("share").applyInArrow(
            _make_contraction_step(len(leaders_by_round)), _LEADER_CANDIDATE_SCHEMA
        )
        leader = F.min(struct("priority", "leader"))["leader"]
        leaders_by_round.append(
            checkpoint(candidates.groupBy("node").agg(leader.alias("component")))
        )
        if n_edges <= LINKS_PER_TASK:
            break
        edges = checkpoint(
            salted_join(
                edges, leaders_by_round[-1].toDF("a", "new_a"), "a", spread_by="b"
            )
        )
        edges = salted_join(
            edges, leaders_by_round[-1].toDF("b", "new_b"), "b", spread_by="a"
        )
        edges = edges.filter(col("new_a") != col("new_b"))
        edges = edges.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        ).distinct()

    components = (
        leaders_by_round.pop()
        if leaders_by_round
        else create_local_df(edges.sparkSession, [], "node bigint, component bigint")
    )
    for leaders in reversed(leaders_by_round):
        resolved = salted_join(
            leaders,
            components.toDF("component", "final"),
            "component",
            "node",
            keep_all=True,
        )
        components = checkpoint(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def merge_leaders(leaders: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge the components connected by new edges and return the updated leaders (vectorized union-find).

    ``leaders`` maps each node to the smallest node in its component. ``endpoints`` has two rows and a column per edge.
    """
    leaders, endpoints = leaders.copy(), leaders[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(leaders, endpoints.max(axis=0), endpoints.min(axis=0))
        while (leaders[leaders] != leaders).any():
            leaders = leaders[leaders]
        endpoints = leaders[endpoints]
    return leaders


def _make_contraction_step(seed: int) -> Callable[[pa.Table], pa.Table]:
    def propose_leaders(edges: pa.Table) -> pa.Table:
        """Return each node's candidate leader: the node with the smallest priority in its local component."""
        nodes, endpoints = np.unique(
            np.stack([edges["a"], edges["b"]]), return_inverse=True
        )
        priorities = uniform_draws(nodes, np.zeros(1), seed)[0]
        order = np.argsort(priorities)
        leader_indices = order[
            merge_leaders(np.arange(len(nodes)), np.argsort(order)[endpoints])
        ]
        return pa.table(
            {
                "node": nodes[order],
                "leader": nodes[leader_indices],
                "priority": priorities[leader_indices],
            }
        )

    return propose_leaders
