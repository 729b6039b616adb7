"""Fuzzy matching of misspelled names by edit distance, using signatures as equi-join keys."""

from __future__ import annotations

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.operators.graphs import connected_components
from matledger.operators.log import union_catalogs
from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.validation import find_unmatched_cells
from matledger.schemas import SKILLS, Tables
from matledger.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 10


def misspellings(log: DataFrame, catalogs: Tables) -> DataFrame:
    """Return each ``name`` in the log that is missing from its ``catalog``, with ``num_cells``."""
    cells = find_unmatched_cells(log, catalogs).filter(F.col("name").isNotNull())
    name_counts = cells.groupBy("catalog", "name").agg(F.count("*").alias("num_cells"))
    return materialize(name_counts, "misspellings")


def suggest_fixes(
    names: DataFrame, catalogs: Tables, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Add the nearest catalog name as ``suggestion``, ignoring case and surrounding spaces.

    Each catalog name is split into ten segments. Two edits affect at most two of them, so a string
    within that distance equals the name once two segments are masked on both sides. Blocking on
    all remaining segments keeps the candidate set small even when thousands of classes end in the
    same weekday and hour, and the number of signatures is independent of string length.
    """
    normalized_name = F.trim(F.lower("name")).alias("text")
    catalog_names = union_catalogs(catalogs).select("catalog", "name").distinct()
    catalog_signatures = _add_masked_signatures(
        catalog_names.select("*", normalized_name), max_distance, 0
    )
    catalog_signatures = catalog_signatures.toDF(
        "catalog", "suggestion", "listed_text", "signature"
    )
    input_signatures = _add_masked_signatures(
        names.select("catalog", "name", normalized_name), max_distance, max_distance
    )
    # Force a sort-merge join: Spark uses pre-explode size estimates and would try to broadcast.
    best_matches = (
        input_signatures.join(
            catalog_signatures.hint("merge"), ["catalog", "signature"]
        )
        .withColumn("distance", F.levenshtein("text", "listed_text", max_distance))
        .filter(F.col("distance") >= 0)
        .groupBy("catalog", "name")
        .agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    )
    with_suggestions = names.join(best_matches, ["catalog", "name"], "left")
    return with_suggestions.select(*names.columns, "best.suggestion", "best.distance")


def correct_names(log: DataFrame, catalogs: Tables, fixes: DataFrame) -> DataFrame:
    """Replace unmatched names in the log with their ``suggestion``, and add ``num_fixes`` per row.

    Fixes are joined only to the unmatched cells, so the full log is joined once, on row number.
    """
    suggestions = fixes.filter(F.col("suggestion").isNotNull())
    cells = find_unmatched_cells(log, catalogs, ["row_no"]).join(
        suggestions, ["catalog", "name"]
    )
    fix_entry = F.struct(F.concat_ws(":", "catalog", "name"), "suggestion")
    row_fixes = cells.groupBy("row_no").agg(
        F.map_from_entries(F.collect_set(fix_entry)).alias("fixes"),
        F.count("*").alias("num_fixes"),
    )
    catalog_by_column = {"class": "class"} | {
        slot: skill.name for skill in SKILLS for slot in skill.slots
    }
    corrections = {
        column: F.coalesce(
            F.col("fixes")[F.concat(F.lit(f"{catalog}:"), column)], column
        )
        for column, catalog in catalog_by_column.items()
    }
    corrected = log.join(
        materialize(row_fixes, "row-fixes"), "row_no", "left"
    ).withColumns(corrections)
    return corrected.select(*log.columns, F.zeroifnull("num_fixes").alias("num_fixes"))


def group_spelling_variants(names: DataFrame) -> DataFrame:
    """Cluster names connected by chains of single edits, ignoring case, and add each name's group.

    Strings one edit apart share a pattern with one wildcard, which matches zero or one character.
    Each string is linked only to the smallest node of its pattern, which avoids pairwise edges.
    """
    nodes = names.withColumn("text", F.lower("name"))
    nodes = nodes.withColumn("node", _digest("catalog", "text"))
    offset, length = F.col("place"), F.length("text")
    suffix = F.col("text").substr(offset + F.col("skipped") + 1, length)
    pattern = _digest("catalog", offset, F.left("text", offset), suffix)
    patterns = materialize(
        nodes.withColumn("place", F.explode(F.sequence(F.lit(0), length)))
        .withColumn("skipped", F.explode(F.lit([0, 1])))
        .filter(offset + F.col("skipped") <= length)
        .select("node", pattern.alias("pattern")),
        "wildcard-patterns",
    )
    hubs = aggregate_for_skew_join(patterns, ["pattern"], F.min("node").alias("hub"))
    edges = patterns.join(hubs.filter(F.col("num_rows") > 1), "pattern")
    components = connected_components(edges, "node", "hub")

    members = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    canonical_name = F.min_by("name", F.struct(-F.col("num_cells"), "name")).alias(
        "group_name"
    )
    grouped = members.join(
        aggregate_for_skew_join(members, ["root"], canonical_name), "root"
    )
    return grouped.select(
        *names.columns, "group_name", F.col("num_rows").alias("group_size")
    )


def _digest(*parts: Column | str) -> Column:
    """Hash ``parts`` to a fixed-size key, so a long string is not shuffled once per character."""
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def _add_masked_signatures(
    df: DataFrame, num_masked: int, max_length_delta: int
) -> DataFrame:
    """Add a ``signature`` for each combination of masked segments and their length changes."""
    delta_range = range(-max_length_delta, max_length_delta + 1)
    masks = [
        {"segments": segments, "growth": deltas}
        for segments in combinations(range(_NUM_SEGMENTS), num_masked)
        for deltas in product(delta_range, repeat=num_masked)
        if sum(map(abs, deltas)) <= max_length_delta
    ]
    schema = "array<struct<segments: array<int>, growth: array<int>>>"
    with_masks = df.select("*", F.inline(F.from_json(F.lit(json.dumps(masks)), schema)))

    text = F.col("text")
    deltas = [F.col("growth")[i] for i in range(num_masked)]
    original_length = F.length(text) - sum(deltas)

    def segment_offset(segment: Column) -> Column:
        return F.floor(segment * original_length / _NUM_SEGMENTS).cast("int")

    unmasked_parts, start = [], F.lit(0)
    for i in range(num_masked):
        segment = F.col("segments")[i]
        unmasked_parts.append(
            text.substr(start + 1, segment_offset(segment) + sum(deltas[:i]) - start)
        )
        start = segment_offset(segment + 1) + sum(deltas[: i + 1])
    unmasked_parts.append(text.substr(start + 1, F.length(text)))
    signature = F.xxhash64(original_length, "segments", *unmasked_parts)
    return with_masks.select(*df.columns, signature.alias("signature"))
