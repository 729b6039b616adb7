"""Group near duplicates with an exact Jaccard join and adaptive prefixes (Wang et al., 2012).

With shingles ordered from rarest to most common, two similar sets must share a shingle in their
prefixes, which serves as the join key. If both prefixes are extended by m - 1 shingles, they must
share m. Each document chooses its own m by estimated cost, and a candidate pair is verified only
if its extended prefixes overlap by at least the smaller of the two values.

Pairs that are already connected cannot change the components, so the join runs in two passes. The
first compares each document only with the *leader* (most central document) of each prefix shingle,
which connects a large cluster of near duplicates in linear time. The second compares candidates
that are still in different components. This misses no edge between components and avoids all-pairs
comparison within large clusters. When the edges themselves are needed, :func:`similar_pairs` runs
the same join in a single pass.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.llm.frames import in_small_batches, select_unique_by_id
from matledger.llm.shingle_profiles import build_profiles, summarize_shingle_sets
from matledger.llm.tiles import UNCLUSTERED, TILE_KEY, assign_tiles, in_different_crowds
from matledger.operators.graphs import connected_components
from matledger.operators.skew import broadcast_if_small, aggregate_for_skew_join
from matledger.sources.scratch import materialize, shuffle_cleanup_scope

# Members of a component of at least this size are not joined with each other in the second pass.
_LONG_POSTING_LIST_SIZE = 32


class SimilarPairs(NamedTuple):
    """Similarity ``links`` between classes of identical shingle sets, and the class ``members``."""

    links: DataFrame
    members: DataFrame


@in_small_batches
def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum id.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked if the Jaccard
    similarity of their sets of ``shingle_words``-word shingles is at least ``threshold``; shingles
    are compared by 64-bit hash. ``block_rows`` only affects task size.

    A text shorter than ``shingle_words`` words forms a single shingle. A null or blank text has no
    shingles and is never linked. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically smallest text. Other columns are ignored, and empty input gives empty output.
    """
    ratio = _validate_and_get_ratio(threshold, shingle_words)
    with shuffle_cleanup_scope(documents.sparkSession):
        members, profiles = _build_members_and_profiles(documents, ratio, shingle_words)
        roots = _find_components(profiles, ratio, block_rows).withColumnRenamed(
            "node", "class_id"
        )
    component_id = F.coalesce("root", "class_id").alias("component_id")
    return members.join(roots, "class_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


@in_small_batches
def similar_pairs(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_rows: int = 2048,
) -> SimilarPairs:
    """Return all similar pairs, handling input the same way as :func:`near_duplicate_groups`.

    ``members`` has each ``doc_id`` with ``n_shingles`` and ``class_id``, the minimum id with the
    same shingle set; each empty set is its own class. ``links`` has one row per similar pair of
    classes, with ``low``, ``high`` and their Jaccard ``similarity``. Exact duplicates add no links,
    but n distinct, mutually similar texts produce n * (n - 1) / 2, which tiling spreads over tasks.
    """
    ratio = _validate_and_get_ratio(threshold, shingle_words)
    with shuffle_cleanup_scope(documents.sparkSession):
        members, profiles = _build_members_and_profiles(documents, ratio, shingle_words)
        group = F.col("posting").dropFields("id").alias("group")
        postings = _build_postings(profiles, ratio).select("posting.id", "key", group)
        left, right = assign_tiles(
            postings,
            postings,
            partial(_passes_positional_filter, ratio=ratio),
            block_rows,
        )
        candidates = left.join(right.withColumnRenamed("id", "other"), TILE_KEY).filter(
            "id < other"
        )
        links = materialize(
            _links(candidates.select("id", "other"), profiles, ratio), "links"
        )
    return SimilarPairs(links, members)


def _validate_and_get_ratio(threshold: float, shingle_words: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "Need a threshold above 0 and up to 1, and shingles of one word or more"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_members_and_profiles(
    documents: DataFrame, ratio: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Group documents into classes by shingle set, and profile each class that may have links."""
    texts = select_unique_by_id(documents, "doc_id", "text")
    shingle_sets = materialize(
        summarize_shingle_sets(texts, shingle_words), "shingle-sets"
    )
    duplicates = broadcast_if_small(_find_duplicate_sets(shingle_sets), "equal-sets")
    profiles = materialize(
        build_profiles(texts, shingle_sets, duplicates, shingle_words, ratio),
        "profiles",
    )
    class_id = F.coalesce("original", "doc_id").alias("class_id")
    return (
        shingle_sets.join(duplicates, "doc_id", "left").select(
            "doc_id", "n_shingles", class_id
        ),
        profiles,
    )


def _find_duplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return each duplicate ``doc_id`` with ``original``, the minimum id that has the same set."""
    non_empty = shingle_sets.filter(F.col("n_shingles") > 0).select("doc_id", "digest")
    groups = aggregate_for_skew_join(
        non_empty, ["digest"], F.min("doc_id").alias("original")
    )
    duplicates = non_empty.join(groups.filter(F.col("num_rows") > 1), "digest")
    return duplicates.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _find_components(
    profiles: DataFrame, ratio: Fraction, block_rows: int
) -> DataFrame:
    postings = _add_leaders(_build_postings(profiles, ratio))
    filtered_postings = postings.filter(
        _passes_positional_filter(F.col("posting"), F.col("leader"), ratio)
    )
    leader_pairs = filtered_postings.select("posting.id", "leader.id")
    components = connected_components(
        _links(leader_pairs, profiles, ratio), "low", "high"
    )

    labelled = _add_components(postings, components)
    unresolved_keys = broadcast_if_small(
        labelled.filter("is_stray").select("key").distinct(), "contested"
    )
    if unresolved_keys.isEmpty():
        return components

    def should_compare(x: Column, y: Column) -> Column:
        return in_different_crowds(x["crowd"], y["crowd"]) & _passes_positional_filter(
            x, y, ratio
        )

    unresolved = materialize(
        labelled.join(unresolved_keys, "key", "left_semi"), "rivals"
    )
    left, right = assign_tiles(
        unresolved.filter("is_stray"), unresolved, should_compare, block_rows
    )
    right = right.select(*TILE_KEY, "id", "component").toDF(
        *TILE_KEY, "other", "other_component"
    )
    candidates = left.join(right, TILE_KEY).filter(
        F.col("component") != F.col("other_component")
    )
    links = _links(candidates.select("id", "other"), profiles, ratio).drop("similarity")
    return connected_components(links.union(components), "low", "high")


def _build_postings(profiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Build an inverted index with one row per shared shingle (``key``) that can be a first match.

    Each ``posting`` holds the document's ``id``, its ``size``, and the number of shingles
    ``remaining`` from that position on.
    """
    min_overlap = _ceil_multiply(F.col("size"), ratio)
    shortest_prefix = F.slice("prefix", 1, F.col("n_shared") - min_overlap + 1)
    exploded = profiles.select("*", F.posexplode(shortest_prefix).alias("place", "key"))
    posting = F.struct(
        "id", "size", (F.col("n_shared") - F.col("place")).alias("remaining")
    )
    return exploded.select("key", posting.alias("posting"), "centrality")


def _add_leaders(postings: DataFrame) -> DataFrame:
    """Join each posting to its shingle's ``leader``, dropping shingles with only one posting."""
    leader = F.max_by("posting", F.struct("centrality", "posting.id")).alias("leader")
    key_stats = postings.groupBy("key").agg(leader, F.count("*").alias("length"))
    leaders = materialize(
        key_stats.filter(F.col("length") > 1).drop("length"), "leaders"
    )
    return materialize(postings.drop("centrality").join(leaders, "key"), "postings")


def _add_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, tile ``group`` and ``is_stray`` (true if not in the leader's component)."""
    large_clusters = aggregate_for_skew_join(components, ["root"]).filter(
        F.col("num_rows") >= _LONG_POSTING_LIST_SIZE
    )
    cluster_id = F.when(F.col("num_rows").isNotNull(), F.col("root")).alias("crowd")
    labels = broadcast_if_small(
        components.join(large_clusters, "root", "left").select(
            "node", "root", cluster_id
        ),
        "stars",
    )
    flattened = postings.select("key", "posting.*", F.col("leader.id").alias("leader"))
    labelled = flattened.join(labels.toDF("id", "root", "crowd"), "id", "left").join(
        labels.drop("crowd").toDF("leader", "leader_root"), "leader", "left"
    )
    component = F.coalesce("root", "id")
    group = F.struct(
        F.coalesce("crowd", F.lit(UNCLUSTERED)).alias("crowd"), "size", "remaining"
    )
    return labelled.select(
        "id",
        "key",
        group.alias("group"),
        component.alias("component"),
        (component != F.coalesce("leader_root", "leader")).alias("is_stray"),
    )


def _links(
    candidate_pairs: DataFrame, profiles: DataFrame, ratio: Fraction
) -> DataFrame:
    """Verify candidate id pairs and return the matches as ``low``, ``high`` and ``similarity``."""

    def join_profiles(pairs: DataFrame, *columns: str) -> DataFrame:
        pairs = broadcast_if_small(pairs.select("low", "high"), "candidates")
        for join_key, side in (("low", "x"), ("high", "y")):
            side_profiles = profiles.select("id", F.struct("size", *columns)).toDF(
                join_key, side
            )
            pairs = side_profiles.join(pairs, join_key)
        return pairs

    ordered_ids = [
        F.least("one", "other").alias("low"),
        F.greatest("one", "other").alias("high"),
    ]
    unique_pairs = (
        candidate_pairs.toDF("one", "other")
        .filter("one != other")
        .select(*ordered_ids)
        .distinct()
    )
    x, y = F.col("x"), F.col("y")
    min_overlap = _min_overlap(x, y, ratio)
    min_matches = F.least(x["matches"], y["matches"])
    extended_prefixes = (
        F.slice(profile["prefix"], 1, profile["n_shared"] - min_overlap + min_matches)
        for profile in (x, y)
    )
    passes_prefix_filter = F.size(F.array_intersect(*extended_prefixes)) >= min_matches
    filtered_pairs = join_profiles(
        unique_pairs, "n_shared", "matches", "prefix"
    ).filter(passes_prefix_filter)
    overlap = F.size(F.array_intersect(x["shared"], y["shared"]))
    similarity = (overlap / (x["size"] + y["size"] - overlap)).alias("similarity")
    verified_pairs = join_profiles(filtered_pairs, "shared").filter(
        overlap >= min_overlap
    )
    return verified_pairs.select("low", "high", similarity)


def _passes_positional_filter(x: Column, y: Column, ratio: Fraction) -> Column:
    """Check whether two documents can reach the threshold if these postings are the first match."""
    return F.least(x["remaining"], y["remaining"]) >= _min_overlap(x, y, ratio)


def _min_overlap(x: Column, y: Column, ratio: Fraction) -> Column:
    return _ceil_multiply(x["size"] + y["size"], ratio / (1 + ratio))


def _ceil_multiply(count: Column, factor: Fraction) -> Column:
    scaled = count * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", scaled, F.lit(factor.denominator))
