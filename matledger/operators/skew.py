"""Data skew mitigation: prevent a hot key from overloading a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 8 << 20


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize the narrow side of a join and broadcast it if it is within the row and byte limits.

    Otherwise both sides are shuffled, which lets Spark split the other side's skewed partitions.
    """
    materialized_df = materialize(df, label)
    size_bytes = int(
        materialized_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    is_small = (
        size_bytes <= MAX_BROADCAST_BYTES
        and materialized_df.count() <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``num_rows`` and ``agg_exprs`` per key, for joining to a table that may be skewed.

    Spark's skew join optimization applies only when both sides are shuffled, but a plain aggregate
    is already partitioned by its keys. Grouping by a struct of the keys forces the extra shuffle.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_key"))
    return (
        grouped.agg(F.count("*").alias("num_rows"), *agg_exprs)
        .select("_key.*", "*")
        .drop("_key")
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a streaming DataFrame by ``key``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so exact duplicates
    are first removed within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
