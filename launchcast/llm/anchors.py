"""Hamming distance similarity join on 64-bit fingerprints, using the anchor points algorithm (Afrati et al., 2012).

Anchors are the codewords of a covering code, built from a perfect code on each of three bit blocks. Every fingerprint
has one home anchor, within the covering radius in each block. Any match is then within the radius plus the threshold of
that anchor, so each fingerprint probes all anchors within that distance and is compared with the fingerprints assigned
to them.

There are 2 ** 35 anchors. For up to tens of billions of uniformly distributed fingerprints, a probe finds about one
candidate or none, so the comparisons cost no more than the probes.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_count, broadcast, col, lit, shiftleft, shiftright

from launchcast.llm.corpus import checkpoint
from launchcast.llm.skew import salted_join


@dataclass(frozen=True)
class PerfectCode:
    """A cyclic code defined by ``generator``. Exactly one codeword is within ``radius`` of any ``n_bits``-bit value."""

    n_bits: int
    generator: int
    radius: int

    def syndrome(self, block: Column) -> Column:
        """Return the lowest ``n_bits`` bits modulo the generator polynomial, which is 0 for a codeword."""
        return sum(
            bit_count(block.bitwiseAND(mask)) % 2 * (1 << i)
            for i, mask in enumerate(self._parity_checks())
        )

    def moves(self, spark: SparkSession, max_excess: int) -> DataFrame:
        """Map each ``syndrome`` to the bit ``flips`` that yield a codeword and their ``excess`` over the radius."""
        bits = [1 << i for i in range(self.n_bits)]
        flips = np.array(
            [
                sum(combo)
                for n in range(self.radius + max_excess + 1)
                for combo in combinations(bits, n)
            ]
        )
        parities = [
            np.bitwise_count(flips & mask).astype(np.int32) % 2
            for mask in self._parity_checks()
        ]
        syndromes = sum(parity << i for i, parity in enumerate(parities))
        excess = np.maximum(np.bitwise_count(flips).astype(np.int32) - self.radius, 0)
        return spark.createDataFrame(
            pa.table({"syndrome": syndromes, "flips": flips, "excess": excess})
        )

    def _parity_checks(self) -> list[int]:
        """Return the parity-check matrix as one bitmask per syndrome bit."""
        n_checks = self.generator.bit_length() - 1
        remainders = [1]
        while len(remainders) < self.n_bits:
            shifted = remainders[-1] << 1
            remainders.append(
                shifted ^ self.generator if shifted >> n_checks else shifted
            )
        return [
            sum(
                (remainder >> check & 1) << bit
                for bit, remainder in enumerate(remainders)
            )
            for check in range(n_checks)
        ]


# The binary Golay code and the Hamming code of length 15.
GOLAY = PerfectCode(n_bits=23, generator=0b1100_0111_0101, radius=3)
HAMMING = PerfectCode(n_bits=15, generator=0b1_0011, radius=1)

BLOCK_CODES = (GOLAY, GOLAY, HAMMING)


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair ``a``, ``b`` of fingerprints within ``max_distance`` bits, exactly once.

    Expects a materialized table of distinct ``fingerprint`` values. The join is salted to handle skewed anchors.
    """
    fingerprint = col("fingerprint")
    home_anchors = checkpoint(
        with_anchors(fingerprints.select(fingerprint), 0).select(
            fingerprint, col("anchor").alias("home")
        )
    )
    # Matching fingerprints probe each other's home anchors, so comparing them at the greater one is enough.
    probes = with_anchors(home_anchors, max_distance).filter(
        col("anchor") >= col("home")
    )
    probes = probes.select(
        "anchor",
        fingerprint.alias("a"),
        (col("anchor") != col("home")).alias("is_away"),
    )
    candidates = salted_join(
        home_anchors.toDF("b", "anchor"), probes, "anchor", spread_by="b"
    )
    is_match = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return candidates.filter(
        is_match & (col("is_away") | (col("a") < col("b")))
    ).select("a", "b")


def with_anchors(fingerprints: DataFrame, max_excess: int) -> DataFrame:
    """Emit one row per ``anchor`` whose per-block distances exceed the radii by at most ``max_excess`` in total."""
    syndrome_tables = {
        code: broadcast(code.moves(fingerprints.sparkSession, max_excess))
        for code in set(BLOCK_CODES)
    }
    fingerprint = col("fingerprint")
    anchor_mask = (1 << sum(code.n_bits for code in BLOCK_CODES)) - 1
    df = fingerprints.withColumns(
        {"anchor": fingerprint.bitwiseAND(anchor_mask), "reach": lit(max_excess)}
    )
    shift = 0
    for code in BLOCK_CODES:
        updates = {
            "anchor": col("anchor").bitwiseXOR(shiftleft("flips", shift)),
            "reach": col("reach") - col("excess"),
        }
        df = df.withColumn(
            "syndrome", code.syndrome(shiftright(fingerprint, shift))
        ).join(syndrome_tables[code], "syndrome")
        df = (
            df.filter(col("excess") <= col("reach"))
            .withColumns(updates)
            .drop("syndrome", "flips", "excess")
        )
        shift += code.n_bits
    return df.drop("reach")
