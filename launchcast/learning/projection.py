"""A 2-D projection of games onto the first two principal components of their tag vectors."""

import math
import threading
from dataclasses import dataclass
from itertools import zip_longest
from typing import Self

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit

from launchcast.functions.columns import array_literal, alias_columns
from launchcast.learning.terms import TagVectors, sparse_entries

AXES = ("map_x", "map_y")

# Round coordinates to this many decimals to remove floating-point noise caused by distributed summation order.
DECIMALS = 9

# Without a native LAPACK, concurrent decompositions in the same JVM can fail to converge.
_FIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class PrincipalAxes:
    """Up to two principal ``components`` of the tag vectors, and the ``mean`` vector used as the map's origin."""

    components: list[list[float]]
    mean: list[float]

    @classmethod
    def fit(cls, vectors: TagVectors) -> Self:
        """Fit PCA on all games. The result has no components if there are fewer than two games."""
        terms = vectors.vocabulary.terms
        if vectors.vocabulary.n_games < 2:
            return cls([], [])
        with _FIT_LOCK:
            components = (
                PCA(k=min(len(AXES), len(terms)), inputCol="vector")
                .fit(vectors.games)
                .pc.toArray()
                .T
            )
        mean = vectors.games.select(Summarizer.mean(col("vector"))).first()[0].toArray()
        return cls(
            [
                (component * _canonical_sign(component, terms)).tolist()
                for component in components
            ],
            mean.tolist(),
        )

    def of(self, entries: Column) -> dict[str, Column]:
        """Project a vector's ``entries`` onto each axis, using 0 for an axis that has no component."""
        coordinates = [
            _project_onto_component(entries, component, self.mean)
            for component in self.components
        ]
        return dict(zip_longest(AXES, coordinates, fillvalue=lit(0.0)))


def principal_map(vectors: TagVectors) -> DataFrame:
    """Fit PCA and return ``appid``, ``map_x`` and ``map_y`` for every game."""
    return vectors.games.select(
        "appid", *alias_columns(PrincipalAxes.fit(vectors).of(sparse_entries("vector")))
    )


def _canonical_sign(component: np.ndarray, terms: list[str]) -> float:
    """Return the sign that makes the largest-magnitude loading positive, breaking ties alphabetically by term."""
    max_indices = np.flatnonzero(
        np.abs(component) >= np.abs(component).max() - 10.0**-DECIMALS
    )
    return np.sign(component[min(max_indices, key=terms.__getitem__)])


def _project_onto_component(
    entries: Column, component: list[float], mean: list[float]
) -> Column:
    # Subtract the projected mean to centre the result while keeping the vectors sparse.
    loadings = array_literal(component, "double")
    offset = lit(-math.sumprod(component, mean))
    return F.round(
        aggregate(
            entries,
            offset,
            lambda acc, entry: acc + entry["value"] * loadings[entry["position"]],
        ),
        DECIMALS,
    )
