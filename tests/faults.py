"""Fault injection helpers that simulate task failures, such as those from executor loss."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after its last batch."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed for the test")

    return df.mapInArrow(fail_after_last_batch, df.schema)
