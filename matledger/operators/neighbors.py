"""Approximate nearest neighbor search by cosine similarity, with cost linear in the row count.

Similar vectors have their largest weights in the same dimensions. Vectors are therefore sorted by
their top dimensions several times, with slightly perturbed weights, and compared only within their
block of each ordering. Blocks have a fixed size even when many vectors are identical.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matledger.operators.ordering import add_row_numbers
from matledger.session import register_pickle_by_value
from matledger.sources.scratch import materialize

register_pickle_by_value(__name__)

_LEADING_DIMENSIONS = 8


def find_nearest_neighbors(
    vectors: DataFrame, count: int, num_orderings: int = 6, block_size: int = 512
) -> DataFrame:
    """Return ``count`` ``neighbor`` rows per ``id``, with their exact ``similarity`` and ``rank``.

    ``vectors`` has an ``id`` and two arrays of equal length, ``dimensions`` and ``weights``. The
    search is exact when the input has fewer rows than two full blocks.
    """
    vectors = materialize(vectors, "vectors")
    num_vectors = max(vectors.count(), 1)
    block_size = max(block_size, count + 1)
    num_blocks = max(num_vectors // block_size, 1)
    ordering_ids = F.sequence(F.lit(1), F.lit(num_orderings if num_blocks > 1 else 1))
    keyed_df = vectors.withColumn("order", F.explode(ordering_ids)).select(
        "order", _sort_key(), "id"
    )
    numbered_df = add_row_numbers(
        keyed_df, ["order", "key", "id"], column="place", start=0
    )
    # Assign the remainder to the last block so that every row has enough candidate neighbors.
    block_id = F.least(
        F.floor(F.col("place") % num_vectors / block_size), F.lit(num_blocks - 1)
    )
    blocks_df = numbered_df.select("id", "order", block_id.alias("block")).join(
        vectors, "id"
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _find_neighbors_in_block(block, count)

    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, neighbor {id_type}, similarity double"
    candidates_df = blocks_df.groupBy("order", "block").applyInArrow(
        search_block, schema
    )
    similarity_window = Window.partitionBy("id").orderBy(
        F.desc("similarity"), "neighbor"
    )
    return (
        candidates_df.repartition("id")
        .dropDuplicates(["id", "neighbor"])
        .withColumn("rank", F.row_number().over(similarity_window))
        .filter(F.col("rank") <= count)
    )


def _sort_key() -> Column:
    def perturb_weight(dimension: Column, weight: Column) -> Column:
        scale = F.exp(F.hash("order", dimension) / 2**32)
        return F.struct(
            (-weight * scale).alias("lightness"), dimension.alias("dimension")
        )

    sorted_dimensions = F.sort_array(
        F.zip_with("dimensions", "weights", perturb_weight)
    )["dimension"]
    return F.slice(sorted_dimensions, 1, _LEADING_DIMENSIONS).alias("key")


def _find_neighbors_in_block(block: pa.Table, count: int) -> pa.Table:
    dimensions, weights = (
        block[name].combine_chunks() for name in ("dimensions", "weights")
    )
    unique_dims, col_indices = np.unique(
        dimensions.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(block), len(unique_dims)))
    matrix[dimensions.value_parent_indices().to_numpy(), col_indices] = (
        weights.flatten().to_numpy()
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix /= np.where(norms > 0, norms, 1)
    similarity = np.clip(matrix @ matrix.T, -1, 1)
    np.fill_diagonal(similarity, -np.inf)

    count = min(count, len(block) - 1)
    query_idx = np.repeat(np.arange(len(block)), count)
    neighbor_idx = np.argpartition(-similarity, count, axis=1)[:, :count].ravel()
    ids = block["id"]
    return pa.table(
        {
            "id": ids.take(query_idx),
            "neighbor": ids.take(neighbor_idx),
            "similarity": similarity[query_idx, neighbor_idx],
        }
    )
