"""Group near-duplicate embeddings by cosine similarity using an inverted multi-index.

Each vector is assigned to one grid cell and probes nearby cells, where it is compared exactly with
the vectors indexed there. Only the vector in the lower-numbered cell probes the other's cell, so
each pair is found once and tasks can return counts and a spanning forest instead of pairs.

Identical vectors are indexed once. A *dense cluster* is a ball around a dense region of the sample
whose radius is half the threshold angle. Its members are all linked by the triangle inequality, so
their links are counted without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.llm.arrays import to_list_array, to_matrix, lengths_to_offsets
from matledger.llm.frames import bounded_sample, extend_schema, select_unique_by_id
from matledger.llm.multi_index import MultiIndex
from matledger.llm.tiles import UNCLUSTERED, TILE_KEY, assign_tiles, in_different_crowds
from matledger.llm.vectors import normalize_rows, filter_valid_vectors
from matledger.operators.graphs import connected_components, contract_edges
from matledger.sources.scratch import materialize, shuffle_cleanup_scope

_MIN_CENTROIDS = 4
_POINTS_PER_CENTROID = 8
_DENSE_CLUSTER_SAMPLE_SIZE = 2048
_DENSE_CLUSTER_MIN_SAMPLES = 4
_ROWS_PER_TRAVERSAL = 1024
_ROUNDING_TOLERANCE = 1e-9


def group_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    cell_rows: int = 512,
    sample_size: int = 16_384,
    block_rows: int = 1536,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and keep one per connected component.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.
    Pairs below the threshold are never linked, and pairs right at it are linked with approximately
    the given ``recall``. The grid is fitted on at most ``sample_size`` vectors and targets
    ``cell_rows`` vectors per cell; all vectors are indexed. ``block_rows`` only affects task size.

    Vectors that are null, zero, have an unexpected dimension, or contain null or non-finite values
    get no links. Rows with a null id are dropped, and duplicate ids keep the smallest vector. Extra
    columns are ignored, and empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and up to 1")
    unique_df = select_unique_by_id(embeddings, "vec_id", "embedding")
    vectors, n_vectors = filter_valid_vectors(unique_df)
    # Hashing skips null elements, so include the array length in the digest.
    hashes = (F.xxhash64(F.size("embedding") + salt, "embedding") for salt in (0, 1))
    digest = F.struct(*hashes).alias("digest")
    if n_vectors:
        with shuffle_cleanup_scope(embeddings.sparkSession):
            distinct = vectors.groupBy("embedding").agg(
                F.min("vec_id").alias("id"), F.count("*").alias("copies")
            )
            distinct = materialize(distinct, "distinct-vectors")
            n_distinct = distinct.count()
            sample = bounded_sample(distinct, "id", sample_size, n_distinct).toArrow()
            centers, sample = _find_dense_clusters(
                normalize_rows(to_matrix(sample["embedding"])), threshold
            )
            n_centroids = min(
                isqrt(n_distinct // cell_rows) + 1, len(sample) // _POINTS_PER_CENTROID
            )
            index = MultiIndex(
                sample, max(n_centroids, _MIN_CENTROIDS), threshold, recall, seed
            )
            indexed = materialize(
                _place(distinct, index, centers, threshold), "placed-vectors"
            )
            linked = _link_similar_vectors(indexed, threshold, block_rows).join(
                indexed.select("id", digest), "id"
            )
            linked = materialize(linked, "linked-vectors")
        with_links = unique_df.select("vec_id", digest).join(linked, "digest", "left")
    else:
        with_links = unique_df.withColumns(
            {"n_links": F.lit(None), "root": F.lit(None)}
        )
    component_id = F.coalesce("root", "vec_id")
    return with_links.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _find_dense_clusters(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense cluster centers and the sample with each cluster replaced by its center."""
    candidates = sample[:_DENSE_CLUSTER_SAMPLE_SIZE]
    is_similar = candidates @ candidates.T >= threshold
    unassigned = np.ones(len(candidates), bool)
    centers = sample[:0]
    for idx in np.argsort(-is_similar.sum(axis=1), kind="stable"):
        members = is_similar[idx] & unassigned
        if members.sum() >= _DENSE_CLUSTER_MIN_SAMPLES:
            centers = np.vstack(
                [
                    centers,
                    normalize_rows(candidates[members].mean(axis=0, keepdims=True)),
                ]
            )
            unassigned &= ~members
    return centers, np.vstack(
        [
            centers,
            sample[_assign_dense_clusters(sample, centers, threshold) == UNCLUSTERED],
        ]
    )


def _assign_dense_clusters(
    vectors: np.ndarray, centers: np.ndarray, threshold: float
) -> np.ndarray:
    half_angle_cosine = np.full(
        len(vectors), sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    )
    nearest = np.column_stack([half_angle_cosine, vectors @ centers.T]).argmax(axis=1)
    return np.where(nearest > 0, nearest, UNCLUSTERED)


def _place(
    df: DataFrame, index: MultiIndex, centers: np.ndarray, threshold: float
) -> DataFrame:
    """Add each vector's dense cluster (``group``), cell (``home``) and probe cells (``visits``)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(_ROWS_PER_TRAVERSAL):
                vectors = normalize_rows(to_matrix(batch["embedding"]))
                cells, offsets = index.cells_to_visit(vectors)
                home_cells = cells[offsets[:-1]]
                probe_mask = cells >= np.repeat(home_cells, np.diff(offsets))
                yield (
                    batch.append_column(
                        "group", _assign_dense_clusters(vectors, centers, threshold)
                    )
                    .append_column("home", home_cells)
                    .append_column(
                        "visits",
                        to_list_array(
                            cells[probe_mask], lengths_to_offsets(probe_mask)[offsets]
                        ),
                    )
                )

    extra_ddl = "group long, home long, visits array<long>"
    return df.mapInArrow(assign_cells, extend_schema(df, extra_ddl))


def _link_similar_vectors(
    indexed: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the ``id``, ``n_links`` and component ``root`` of each distinct vector."""

    def compare_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        sides = (queries, candidates)
        query_vectors, candidate_vectors = (
            normalize_rows(to_matrix(side["embedding"])) for side in sides
        )
        ids, home_cells, copies = (
            [side[name].to_numpy() for side in sides]
            for name in ("id", "home", "copies")
        )
        is_linked = query_vectors @ candidate_vectors.T >= threshold
        same_cell = home_cells[0] == home_cells[1][0]
        is_linked[same_cell] &= ids[0][same_cell, None] < ids[1]
        left, right = np.nonzero(is_linked)
        links = np.concatenate(
            [
                np.bincount(left, copies[1][right], len(queries)),
                np.bincount(right, copies[0][left], len(candidates)),
            ]
        ).astype(np.int64)
        counts = pa.table({"id": np.concatenate(ids), "links": links}).filter(links > 0)
        nodes, roots = contract_edges(np.column_stack([ids[0][left], ids[1][right]]))
        forest = pa.table({"id": nodes, "root": roots})
        return pa.concat_tables([counts, forest], promote_options="default")

    columns = ["id", "group", "home", "copies", "embedding"]
    queries = indexed.select(*columns, F.explode("visits").alias("key"))
    candidates = indexed.select(*columns, F.col("home").alias("key"))
    # Re-alias the columns with toDF to avoid ambiguous references in the self-cogroup.
    queries, candidates = (
        side.toDF(*side.columns).groupBy(*TILE_KEY)
        for side in assign_tiles(queries, candidates, in_different_crowds, block_rows)
    )
    tile_links = queries.cogroup(candidates).applyInArrow(
        compare_tile, "id long, links long, root long"
    )
    all_links = materialize(
        tile_links.unionByName(_count_implicit_links(indexed)), "vector-links"
    )

    roots = connected_components(
        all_links.filter(F.col("root").isNotNull()), "id", "root"
    )
    totals = all_links.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = totals.join(roots.withColumnRenamed("node", "id"), "id", "left")
    return joined.select("id", "n_links", F.coalesce("root", "id").alias("root"))


def _count_implicit_links(indexed: DataFrame) -> DataFrame:
    """Count each vector's links to its exact duplicates and the rest of its dense cluster."""
    clusters = indexed.filter(F.col("group") != UNCLUSTERED).groupBy("group")
    # Safe to broadcast: at most _DENSE_CLUSTER_SAMPLE_SIZE / _DENSE_CLUSTER_MIN_SAMPLES clusters.
    clusters = F.broadcast(
        clusters.agg(F.sum("copies").alias("members"), F.min("id").alias("root"))
    )
    links = (F.coalesce("members", "copies") - 1).alias("links")
    return indexed.join(clusters, "group", "left").select("id", links, "root")
