"""Near-duplicate detection for embeddings using exact cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from launchcast.llm.batches import to_binary_array, lengths_to_offsets
from launchcast.llm.components import connected_components
from launchcast.llm.corpus import store
from launchcast.llm.grid_order import cosine_similarity_join
from launchcast.llm.skew import salted_join


def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` arrays have equal length and a cosine
    similarity, in double precision, of at least ``min_cosine``. A row has no links if its label is null, or its
    embedding is null, empty, all zero or contains a null or non-finite element. Duplicate rows link to each other.
    ``component_id`` is the smallest id in the row's connected component (nulls last), and a row is ``kept`` if its id
    equals it. Other columns are dropped, and empty input produces empty output.

    Identical vectors are deduplicated before the similarity join, so exact duplicates add no comparisons.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("The least cosine must be from -1 to below 1.")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    dtype, element_type = (
        (np.dtype("<f4"), "float") if is_float32 else (np.dtype("<f8"), "double")
    )
    vector = _serialize_valid_embedding(col("embedding").cast(f"array<{element_type}>"))
    blocking_key = concat(
        octet_length("vector").cast("string"), lit(":"), col("label").cast("string")
    )
    vector_hash = unhex(sha2(concat(col("group").cast("binary"), "vector"), 256))
    serialized = embeddings.select(
        "vec_id", "label", explode(array(vector)).alias("vector")
    )
    serialized = serialized.withColumn("group", blocking_key).withColumn(
        "key", vector_hash
    )

    row_count = count("*").alias("count")
    deduplicated = (
        serialized.filter(isnotnull("group"))
        .groupBy("group", "vector")
        .agg(F.min("vec_id").alias("first_copy"), row_count)
    )
    points = store(
        deduplicated.withColumns(
            {"key": vector_hash, "point": monotonically_increasing_id()}
        ),
        "distinct_vectors",
    )
    matches = store(cosine_similarity_join(points, dtype, min_cosine), "close_vectors")

    edges = (
        matches.filter(col("point") != col("leader"))
        .select("point", "leader")
        .toDF("a", "b")
    )
    link_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    link_counts = link_counts.join(
        connected_components(edges).toDF("point", "component"), "point"
    )
    linked = points.drop("group", "vector").join(link_counts, "point", "left")
    linked = linked.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)) + col("count") - 1,
            "component": coalesce("component", "point"),
        }
    )
    linked = store(linked.filter(col("n_links") > 0), "linked_vectors")
    representatives = store(
        linked.groupBy("component").agg(
            F.min("first_copy").alias("component_id"), row_count
        ),
        "vector_groups",
    )
    component_lookup = salted_join(
        linked, representatives, "component", "point", counts=representatives
    ).select("key", "n_links", "component_id")

    # Rows with a null key use their id as the join key, since null keys would all hash to one partition and cause skew.
    keyed = serialized.select(
        "vec_id",
        coalesce("key", col("vec_id").cast("string").cast("binary")).alias("key"),
    )
    members = salted_join(
        keyed, component_lookup, "key", spread_by="vec_id", keep_all=True, counts=linked
    )
    component_id = coalesce("component_id", "vec_id")
    return members.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _serialize_valid_embedding(embedding: Column) -> Column:
    """Serialize an embedding to bytes if all its values are finite and at least one is nonzero, else return null."""

    @arrow_udf("binary")
    def serialize(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(arrays.value_lengths().fill_null(0).to_numpy())
        n_nonfinite, n_nonzero = (
            np.diff(lengths_to_offsets(flags)[offsets])
            for flags in (~np.isfinite(values), values != 0)
        )
        valid_indices = pa.array(
            np.arange(len(arrays)), mask=(n_nonfinite > 0) | (n_nonzero == 0)
        )
        return to_binary_array(values, offsets).take(valid_indices)

    return serialize(embedding)
