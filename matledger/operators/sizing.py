"""Scale the task count with input size to keep memory use per task stable.

Spark sizes tasks by compressed bytes. A row of ids and counts takes a few bytes on disk but about a
hundred in a hash table or sort buffer, so a default-sized task would need gigabytes of memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

BYTES_PER_TASK = 2 << 20

# Above this limit, shuffle tracking overhead costs more than letting larger tasks spill.
_MAX_TASKS = 100_000
_UNKNOWN_SIZE = 2**63 - 1


def task_count(*inputs: DataFrame) -> int | None:
    """Estimate the task count from the source sizes of ``inputs``, or None if one per core is enough.

    Uses only existing plan statistics, so no Spark job is triggered.
    """
    required_tasks = math.ceil(
        sum(map(_estimate_source_bytes, inputs)) / BYTES_PER_TASK
    )
    num_cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return min(required_tasks, _MAX_TASKS) if required_tasks > num_cores else None


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``num_tasks`` partitions, or let Spark choose if it is None."""
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def _estimate_source_bytes(rows: DataFrame) -> int:
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
