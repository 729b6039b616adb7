"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matledger.session import session_defaults
from matledger.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, use a temporary directory in local mode and raise ``RuntimeError`` on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matledger-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so that they do not accumulate."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_SCOPE.reset, _SCOPE.set(exit_stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder, deleted when its scope or the application exits."""
    return Folder(spark, get_shared_folder(spark)).create_temporary(label, _SCOPE.get())


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    Intended for queries that write their results. By default, cleanup waits for garbage collection.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_defaults(spark, {setting: "true"})


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
