"""Sort each document's shingles by ascending frequency and choose its prefix filter length.

Shingles are shuffled as 64-bit hashes in packed blocks, first by shingle for counting and then back
by document. A shingle that occurs in only one document cannot match and is dropped before the
second shuffle. Most documents have too many unique shingles to be similar to any other document,
and get no profile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    expand_spans,
    get_bytes_and_offsets,
    segment_sums,
    split_batches,
)
from matledger.llm.words import shingle_sets
from matledger.operators.stacking import union_by_name

MAX_MATCHES = 8

_BATCH_BYTES = 2 * MEGABYTE
_SHINGLES_PER_TASK = 1_500_000
# A shingle found in this many documents of one batch may be a hot key, too large for one task.
_MIN_COMMON_BATCH_COUNT = 4
_MAX_COMMON_SHINGLES = 500_000
_FIELD_DTYPES = {
    "shingle": np.int64,
    "id": np.int64,
    "size": np.int64,
    "frequency": np.float32,
}

_Entries = dict[str, np.ndarray]


def summarize_shingle_sets(texts: DataFrame, n: int) -> DataFrame:
    """Return each ``doc_id`` with the size and 128-bit ``digest`` of its ``n``-word shingle set.

    The first row of each batch also lists that batch's frequent shingles in ``common``.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            shingles, offsets = shingle_sets(batch["text"], n)
            digests = [
                xxhash.xxh128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            unique_shingles, doc_counts = np.unique(shingles, return_counts=True)
            is_common = doc_counts >= _MIN_COMMON_BATCH_COUNT
            common = pa.record_batch(
                {
                    "shingle": unique_shingles[is_common],
                    "holders": doc_counts[is_common],
                }
            )
            common_offsets = np.minimum(np.arange(len(offsets)), 1) * len(common)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": digests,
                    "common": to_list_array(common.to_struct_array(), common_offsets),
                }
            )

    common_field = "common array<struct<shingle: long, holders: long>>"
    return texts.mapInArrow(
        summarize_partition,
        f"doc_id long, n_shingles long, digest binary, {common_field}",
    )


def build_profiles(
    texts: DataFrame,
    summaries: DataFrame,
    excluded_ids: DataFrame,
    n: int,
    threshold: Fraction,
) -> DataFrame:
    """Build profiles for documents with enough shared shingles to possibly reach ``threshold``.

    ``summaries`` is the output of :func:`summarize_shingle_sets`. The ``doc_id`` values in
    ``excluded_ids`` count towards frequencies but get no profile. A profile contains the document's
    ``id``, its shingle set ``size``, its ``n_shared`` ``shared`` shingles in ascending frequency
    order, the number of prefix ``matches`` required of a candidate, the shared shingles of the
    corresponding ``prefix``, and its ``centrality``, the mean log frequency.

    To avoid skew, the most common shingles are partitioned by document id instead of shingle hash,
    and are sorted last. Which shingles are treated as common affects only performance.
    """
    occurrences = F.aggregate(
        "common.holders", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    totals = summaries.agg(
        F.count("*"), F.sum("n_shingles"), F.sum(occurrences)
    ).first()
    n_documents, n_shingles, n_occurrences = (total or 0 for total in totals)
    sc = texts.sparkSession.sparkContext
    n_partitions = max(n_shingles // _SHINGLES_PER_TASK + 1, sc.defaultParallelism)
    common_frequencies = sc.broadcast(
        _find_most_common_shingles(summaries, n_occurrences) + n_documents
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            shingles, offsets = shingle_sets(batch["text"], n)
            ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            is_common = common_frequencies.value.index.get_indexer(shingles) >= 0
            yield _partition_entries(
                {"id": ids, "shingle": shingles},
                np.where(is_common, ids, shingles),
                n_partitions,
            )

    def count_shingles(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _unpack_entries(list(blocks), "id", "shingle")
        codes, unique_shingles = pd.factorize(entries["shingle"])
        frequencies = np.fmax(
            np.bincount(codes),
            common_frequencies.value.reindex(unique_shingles).to_numpy(),
        )
        entries["frequency"] = frequencies[codes]
        shared = _take_entries(entries, np.flatnonzero(entries["frequency"] > 1))
        yield _partition_entries(shared, shared["id"], n_partitions)

    def emit_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = (column.to_numpy() for column in batch.columns)
            yield _partition_entries({"id": ids, "size": sizes}, ids, n_partitions)

    def assemble_profiles(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = list(blocks)
        entries = _unpack_entries(blocks, "id", "shingle", "frequency")
        yield _build_profile_batch(
            entries, _unpack_entries(blocks, "id", "size"), threshold
        )

    def map_to_blocks(df: DataFrame, func: Callable, *fields: str) -> DataFrame:
        return df.mapInArrow(
            func, ", ".join(["task int", *(f"{f} binary" for f in fields)])
        )

    shingle_blocks = map_to_blocks(
        texts, emit_shingles, "id", "shingle"
    ).repartitionById(n_partitions, "task")
    doc_sizes = summaries.select("doc_id", "n_shingles").join(
        excluded_ids, "doc_id", "left_anti"
    )
    doc_blocks = map_to_blocks(
        shingle_blocks, count_shingles, "id", "shingle", "frequency"
    )
    doc_blocks = union_by_name(
        [doc_blocks, map_to_blocks(doc_sizes, emit_sizes, "id", "size")],
        fill_missing=True,
    )
    return doc_blocks.repartitionById(n_partitions, "task").mapInArrow(
        assemble_profiles,
        "id long, size long, n_shared long, shared array<long>,"
        " matches long, prefix array<long>, centrality double",
    )


def choose_match_counts(
    frequencies: np.ndarray, offsets: np.ndarray, min_overlap: np.ndarray
) -> np.ndarray:
    """Choose the number of required prefix matches that minimizes each document's estimated cost.

    Each additional match adds one shingle to the prefix that every candidate is compared with. In
    exchange, fewer candidates need full verification: at most the number of occurrences of the
    prefix shingles in other documents, divided by the match count. ``min_overlap`` is the overlap
    that any similar document must have, so it is an upper bound on the match count.
    """
    matches = np.arange(1, MAX_MATCHES + 1)
    starts = offsets[:-1, None]
    n_shared = np.diff(offsets)[:, None]
    prefix_lengths = n_shared - np.maximum(min_overlap[:, None] - matches, 0)
    cumulative_postings = np.concatenate(
        [[0], np.cumsum(frequencies - 1, dtype=np.float64)]
    )
    n_postings = (
        cumulative_postings[starts + prefix_lengths] - cumulative_postings[starts]
    )
    max_verifications = np.minimum.accumulate(n_postings / matches, axis=1)
    cost = n_postings[:, :1] * prefix_lengths + max_verifications * n_shared
    return matches[
        np.where(matches <= min_overlap[:, None], cost, np.inf).argmin(axis=1)
    ]


def _find_most_common_shingles(summaries: DataFrame, n_occurrences: int) -> pd.Series:
    """Return the counts of shingles with at least ``1 / _MAX_COMMON_SHINGLES`` of ``n_occurrences``.

    At most ``_MAX_COMMON_SHINGLES`` shingles can meet this cutoff.
    """
    counts = (
        summaries.select(F.inline("common"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("n"))
    )
    most_common = counts.where(
        F.col("n") >= n_occurrences / _MAX_COMMON_SHINGLES
    ).toArrow()
    return pd.Series(most_common["n"].to_numpy(), most_common["shingle"].to_numpy())


def _build_profile_batch(
    entries: _Entries, documents: _Entries, threshold: Fraction
) -> pa.RecordBatch:
    ids, sizes = documents.values()
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    doc_indices = pd.Index(ids).get_indexer(entries["id"])
    n_shared = np.bincount(doc_indices[doc_indices >= 0], minlength=len(ids))
    eligible_docs = np.flatnonzero(n_shared >= np.maximum(min_overlap, 1))
    ids, sizes, min_overlap, n_shared = (
        values[eligible_docs] for values in (ids, sizes, min_overlap, n_shared)
    )
    entry_mask = np.isin(doc_indices, eligible_docs)
    entries = _take_entries(entries, entry_mask)
    entries = _take_entries(
        entries,
        np.lexsort([entries["shingle"], entries["frequency"], doc_indices[entry_mask]]),
    )

    offsets = lengths_to_offsets(n_shared)
    matches = choose_match_counts(entries["frequency"], offsets, min_overlap)
    prefix_lengths = n_shared - min_overlap + matches
    prefixes = entries["shingle"][expand_spans(offsets[:-1], prefix_lengths)]
    return pa.record_batch(
        {
            "id": ids,
            "size": sizes,
            "n_shared": n_shared,
            "shared": to_list_array(entries["shingle"], offsets),
            "matches": matches,
            "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            "centrality": segment_sums(np.log(entries["frequency"]), offsets) / sizes,
        }
    )


def _partition_entries(
    entries: _Entries, keys: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Hash-partition entries by ``keys`` into one row per partition, packing each field as binary."""
    partition_ids = (splitmix64(keys.view(np.uint64)) % n_partitions).astype(
        np.min_scalar_type(n_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    counts = np.bincount(partition_ids)
    offsets = lengths_to_offsets(counts[counts > 0])
    fields = {
        name: to_binary_array(
            values.astype(_FIELD_DTYPES[name], copy=False).take(order), offsets
        )
        for name, values in entries.items()
    }
    return pa.record_batch({"task": np.flatnonzero(counts).astype(np.int32), **fields})


def _unpack_entries(blocks: list[pa.RecordBatch], *fields: str) -> _Entries:
    """Unpack and concatenate the entries of all block rows in which ``fields`` are non-null."""
    non_null_blocks = [block.select(fields).drop_null() for block in blocks]
    return {
        name: np.frombuffer(
            b"".join(
                get_bytes_and_offsets(block[name])[0] for block in non_null_blocks
            ),
            _FIELD_DTYPES[name],
        )
        for name in fields
    }


def _take_entries(entries: _Entries, rows: np.ndarray) -> _Entries:
    return {name: values[rows] for name, values in entries.items()}
