"""Incremental full outer join of the move and attendance streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.operators.skew import aggregate_for_skew_join
from matledger.operators.stacking import union_by_name
from matledger.schemas import VISIT_KEY
from matledger.sources.keyed import KeyedTable
from matledger.sources.scratch import materialize
from matledger.sources.warehouse import Transaction
from matledger.streaming.publishing import StreamJob

MATCHES = KeyedTable("move_matches", (*VISIT_KEY, "move_row_id"))


def match_moves(attendance: DataFrame, moves: DataFrame) -> StreamJob:
    """Build a job that matches moves to attendance on the visit key.

    Moves are marked ``matched`` or ``no_attendance``, and visits without moves ``no_moves``.
    A stream-stream outer join would need a time bound between matching rows. Instead, each row
    starts as unmatched, and each batch reconciles the visits that it affects.
    """
    join_keys = list(VISIT_KEY)

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        MATCHES.create(txn, batch_df.schema)
        existing_df = MATCHES.read(
            txn, matching=aggregate_for_skew_join(batch_df, VISIT_KEY).select(join_keys)
        )
        combined_df = union_by_name(
            [materialize(existing_df, "known-matches"), batch_df]
        )
        status = F.col("status")
        visit_flags = aggregate_for_skew_join(
            combined_df,
            VISIT_KEY,
            F.bool_or(status != "no_attendance").alias("is_attended"),
            F.bool_or(status != "no_moves").alias("has_moves"),
        )
        is_matched = F.col("is_attended") & F.col("has_moves")
        unmatched_df = combined_df.filter(status != "matched").join(
            visit_flags, join_keys
        )
        updated_df = unmatched_df.withColumn(
            "status", F.when(is_matched, "matched").otherwise(status)
        )
        # Delete a visit's attendance-only row once it has matching move rows.
        is_superseded = (status == "matched") & F.col("move_row_id").isNull()
        MATCHES.upsert(txn, updated_df.select(batch_df.columns), deleted=is_superseded)

    move_rows = moves.select(*VISIT_KEY, F.col("id").alias("move_row_id"), "move_id")
    unmatched_streams = [
        move_rows.withColumn("status", F.lit("no_attendance")),
        attendance.select(*VISIT_KEY, F.lit("no_moves").alias("status")),
    ]
    return StreamJob(
        "move_matches",
        union_by_name(unmatched_streams, fill_missing=True),
        apply_batch,
        MATCHES.read,
    )
