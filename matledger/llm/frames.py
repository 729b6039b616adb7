"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matledger.llm.arrays import MAX_BATCH_BYTES
from matledger.operators.ranking import get_first_per_group
from matledger.operators.skew import broadcast_if_small
from matledger.session import session_defaults

Step = TypeVar("Step", bound=Callable)

_UNIFORM_BITS = 52


def in_small_batches(func: Step) -> Step:
    """Limit Arrow batches sent to Python to a few megabytes for the jobs that ``func`` runs.

    Spark's default batch of 10,000 documents allocates off-heap buffers several times its size,
    which the executor retains.
    """

    @wraps(func)
    def wrapper(*args, **kwargs):
        all_args = (*args, *kwargs.values())
        df = next(arg for arg in all_args if isinstance(arg, DataFrame))
        conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}
        with session_defaults(df.sparkSession, conf):
            return func(*args, **kwargs)

    return wrapper


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns in the DDL string ``extra_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def select_unique_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Select ``id_col`` (cast to long) and ``content_col``, then :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        df.select(F.col(id_col).cast("long"), content_col), id_col, content_col
    )


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Keep the row with the smallest ``content_col`` (nulls last) for each non-null ``id_col``.

    Full rows are shuffled only if a check of the ids finds duplicates.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.select(id_col).groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    nested_df = df.select(F.struct("*").alias("row"))
    return get_first_per_group(
        nested_df, [f"row.{id_col}"], F.asc_nulls_last(f"row.{content_col}")
    ).select("row.*")


def filter_documents_by_id(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the ``documents`` whose ``doc_id`` is in ``selected``, preserving their schema."""
    ids = broadcast_if_small(selected.select("doc_id"), "chosen-ids")
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_semi")


def deterministic_uniform(key_col: str, seed: int = 0) -> Column:
    """Return a uniform value in (0, 1), exclusive, determined only by ``key_col`` and ``seed``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / float(1 << _UNIFORM_BITS)


def bounded_sample(
    df: DataFrame, key_col: str, size: int, total_rows: int | None = None
) -> DataFrame:
    """Sample at most ``size`` of ``total_rows`` rows, independently of partitioning."""
    total_rows = df.count() if total_rows is None else total_rows
    oversampled = df.filter(
        deterministic_uniform(key_col) < (1.1 * size + 100) / max(total_rows, 1)
    )
    return oversampled.orderBy(deterministic_uniform(key_col)).limit(size)
