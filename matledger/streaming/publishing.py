"""Exactly-once commits of streaming micro-batches to a warehouse.

No job sets a watermark, because athletes log classes months late and those must still count. State
therefore never expires, and is kept in RocksDB rather than on the heap.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matledger.session import session_defaults
from matledger.sources.export_files import SMALL_FILE_SETTINGS
from matledger.sources.files import Folder
from matledger.sources.warehouse import Transaction, Snapshot, Warehouse, empty_table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream with callbacks to ``apply`` each batch to a warehouse and ``read`` the result."""

    name: str
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    read: Callable[[Snapshot], DataFrame]
    output_mode: str = "append"
    settings: dict[str, str] = field(default_factory=dict)

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if None.

        Raises ``RuntimeError`` if the job wrote to this warehouse from a different checkpoint,
        since that checkpoint's batch IDs would be mistaken for this one's.
        """
        committed_stream_id = warehouse.snapshot().properties.get(self._id_property)
        if committed_stream_id not in (None, self._stream_id(warehouse)):
            raise RuntimeError(
                f"{self._checkpoint(warehouse).uri} is not the checkpoint that {self.name}"
                " published from; restore that one, or start again in a new warehouse"
            )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", self._checkpoint(warehouse).uri)
        writer = writer.foreachBatch(
            lambda batch_df, batch: self._publish(warehouse, batch_df, batch)
        )
        with session_defaults(
            warehouse.spark, _stream_settings(warehouse.spark) | self.settings
        ):
            return writer.start()

    def catch_up(self, warehouse: Warehouse) -> Snapshot:
        """Process all available input and return the resulting snapshot."""
        with session_defaults(
            warehouse.spark, _stream_settings(warehouse.spark) | self.settings
        ):
            self.start(warehouse).awaitTermination()
        if self.name not in warehouse.snapshot().properties:
            # No input has arrived yet, so commit an empty batch to create the tables.
            self._publish(
                warehouse, empty_table(warehouse.spark, self.stream.schema), batch=-1
            )
        return warehouse.snapshot()

    @property
    def _id_property(self) -> str:
        return f"{self.name}.stream_id"

    def _checkpoint(self, warehouse: Warehouse) -> Folder:
        return Folder(warehouse.spark, f"{warehouse.root}/_streams/{self.name}")

    def _stream_id(self, warehouse: Warehouse) -> str | None:
        checkpoint = self._checkpoint(warehouse)
        if not checkpoint.has("metadata"):
            return None
        return json.loads(checkpoint.read_text("metadata"))["id"]

    def _publish(self, warehouse: Warehouse, batch_df: DataFrame, batch: int) -> None:
        # Commit the batch ID atomically with the tables so that replays are idempotent.
        with warehouse.publishing() as txn:
            if self.name not in txn.properties or batch > txn.properties[self.name]:
                self.apply(txn, batch_df)
                txn.properties[self.name] = batch
                txn.properties[self._id_property] = self._stream_id(warehouse)
            else:
                # A replayed batch must still be consumed so that Spark's state store advances.
                batch_df.write.format("noop").mode("append").save()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {
        **_STATE_SETTINGS,
        **SMALL_FILE_SETTINGS,
        # AQE does not coalesce streaming shuffle partitions, and each one has a state store.
        "spark.sql.shuffle.partitions": num_cores,
        # Otherwise file listing launches one task per file in the batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
