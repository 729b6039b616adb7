"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A small manifest, written last, lists the folders that make up
each table, and readers use the latest manifest. A failed job therefore leaves the previous version
readable, and nothing is ever overwritten or deleted. Only one writer is supported at a time::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_manifests/<version>.json

Deletes are merge-on-read: the small table ``<table>.retracted`` holds tombstone keys, and reads use
an anti-join to filter out the rows written before each tombstone.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from matledger.operators.stacking import union_by_name
from matledger.schemas import Tables
from matledger.session import PARQUET_SETTINGS, map_concurrently, session_defaults
from matledger.sources.files import Folder
from matledger.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

MANIFESTS_DIR = "_manifests"
RETRACTED_SUFFIX = ".retracted"
LAYER_COLUMN = "_layer"
# A table with this many layers is compacted, dropping retracted rows, before a new layer is added.
MAX_LAYERS = 26


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


class Snapshot(Mapping[str, DataFrame]):
    """One version of a warehouse's tables, with the job metadata stored in ``properties``."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict[str, Any]
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.manifest = manifest
        self.properties: dict[str, Any] = manifest["properties"]
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]

    def __getitem__(self, table: str) -> DataFrame:
        layers = [self.read(table, folders) for folders in self.layers(table)]
        if len(layers) == 1:
            return layers[0]
        older_df = union_by_name(
            layer.withColumn(LAYER_COLUMN, F.lit(n))
            for n, layer in enumerate(layers[:-1])
        )
        tombstones = self[table + RETRACTED_SUFFIX]
        key_conditions = [
            older_df[column] == tombstones[column]
            for column in tombstones.columns
            if column != LAYER_COLUMN
        ]
        visible_df = older_df.join(
            tombstones,
            [*key_conditions, older_df[LAYER_COLUMN] < tombstones[LAYER_COLUMN]],
            "anti",
        )
        return union_by_name([visible_df.drop(LAYER_COLUMN), layers[-1]])

    def __contains__(self, table: object) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return (table for table in self._tables if not table.endswith(RETRACTED_SUFFIX))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, one per write, oldest first."""
        return [
            f"{self.root}/{table}/{write_id}"
            for write_id in self._entry(table)["writes"]
        ]

    def layers(self, table: str) -> list[list[str]]:
        """Split the table's folders into layers at each retraction made on a non-empty table."""
        folders = self.folders(table)
        boundaries = self._entry(table).get("retractions", [])
        return [
            folders[start:end]
            for start, end in pairwise([0, *filter(None, boundaries), None])
        ]

    def folder_sizes(self, table: str) -> list[int]:
        """Return each folder's row count, as recorded at write time."""
        return list(self._entry(table)["writes"].values())

    def read(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table, without applying retractions."""
        if folders:
            return self.spark.read.schema(self.schema(table)).parquet(*folders)
        return empty_table(self.spark, self.schema(table))

    def num_rows(self, table: str) -> int:
        has_retractions = len(self.layers(table)) > 1
        return self[table].count() if has_retractions else sum(self.folder_sizes(table))

    def greatest_id(self, table: str) -> int:
        """Return the maximum ``id`` in the table's folders, or 0, using write stats if present."""
        entry = self._entry(table)
        max_ids = entry.get("greatest_ids", {})
        if not max_ids.keys() >= entry["writes"].keys():
            return (
                self.read(table, self.folders(table)).agg(F.max("id")).first()[0] or 0
            )
        return max((max_ids[write_id] or 0 for write_id in entry["writes"]), default=0)

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self._tables:
            raise KeyError(
                f"Version {self.version} of {self.root} has no table {table}"
            )
        return self._tables[table]


class Transaction(Snapshot):
    """The uncommitted next version of a warehouse. Reads include its pending changes."""

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table, {"schema": schema.jsonValue(), "writes": {}})

    def drop(self, table: str) -> None:
        self._tables.pop(table, None)
        self._tables.pop(table + RETRACTED_SUFFIX, None)

    def truncate(self, table: str) -> int:
        """Empty a table, keeping its schema. Return the number of rows deleted."""
        num_deleted = self.num_rows(table)
        schema = self.schema(table)
        self.drop(table)
        self.create(table, schema)
        logger.info("Deleted %d rows from %s", num_deleted, table)
        return num_deleted

    def keep_folders(self, table: str, count: int) -> None:
        """Keep only the ``count`` oldest folders in a table's manifest entry."""
        entry = self._entry(table)
        entry["writes"] = dict(list(entry["writes"].items())[:count])

    def retract(self, table: str, keys: DataFrame) -> None:
        """Logically delete the existing rows that match ``keys``. Later appends are unaffected.

        If this deletes the entire latest layer, as when a load is rerun, that layer is reused.
        """
        layers = self.layers(table)
        boundaries = self._entry(table).get("retractions")
        if (
            boundaries
            and self.read(table, layers[-1]).join(keys, keys.columns, "anti").isEmpty()
        ):
            self.keep_folders(table, boundaries.pop())
        elif len(layers) >= MAX_LAYERS:
            self.replace(
                table,
                self[table].join(keys, keys.columns, "anti").to(self.schema(table)),
            )
        self._entry(table).setdefault("retractions", []).append(
            len(self.folders(table))
        )
        if latest_layer := len(self.layers(table)) - 1:
            self.append(
                table + RETRACTED_SUFFIX,
                keys.withColumn(LAYER_COLUMN, F.lit(latest_layer)),
            )

    def append(
        self, table: str, df: DataFrame, options: Mapping[str, Any] | None = None
    ) -> int:
        """Append rows by column name, creating the table if needed. Return the number inserted."""
        self.create(table, df.schema)
        schema = self.schema(table)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{table} has the columns {schema.names}, not {df.columns}"
            )
        write_id = uuid.uuid4().hex
        observation = Observation()
        metrics = [F.count("*").alias("rows")]
        if "id" in schema.names and isinstance(schema["id"].dataType, LongType):
            metrics.append(F.max("id").alias("id"))
        observed_df = df.to(schema.toNullable()).observe(observation, *metrics)
        observed_df.write.options(**options or {}).parquet(
            f"{self.root}/{table}/{write_id}"
        )
        num_inserted = observation.get["rows"]
        if num_inserted:
            self._entry(table)["writes"][write_id] = num_inserted
            if "id" in observation.get:
                self._entry(table).setdefault("greatest_ids", {})[write_id] = (
                    observation.get["id"]
                )
        logger.info("Inserted %d rows into %s", num_inserted, table)
        return num_inserted

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace a table's data and schema with ``df``. Return the number of rows written."""
        self.drop(table)
        return self.append(table, df)

    def append_all(self, tables: Tables) -> None:
        """Append to several tables concurrently."""
        map_concurrently(
            self.spark, lambda table: self.append(table, tables[table]), tables
        )

    def replace_all(self, tables: Tables) -> None:
        """Replace several tables concurrently."""
        map_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )


class Warehouse:
    """The versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._manifests = Folder(spark, f"{root}/{MANIFESTS_DIR}")
        self.root = self._manifests.uri.removesuffix(f"/{MANIFESTS_DIR}")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, by default the latest. Version 0 has no tables."""
        if version is None:
            version = self._newest_version()
        manifest = {"tables": {}, "properties": {}}
        if version:
            manifest = json.loads(
                self._manifests.read_text(_format_manifest_name(version))
            )
        return Snapshot(self.spark, self.root, version, manifest)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction, and commit it if the block makes changes and does not raise.

        Scratch tables created within the block are scoped to it.
        """
        current = self.snapshot()
        txn = Transaction(
            self.spark, self.root, current.version + 1, copy.deepcopy(current.manifest)
        )
        with scratch_scope(), session_defaults(self.spark, PARQUET_SETTINGS):
            yield txn
        if txn.manifest != current.manifest:
            self._publish(txn.version, txn.manifest)

    def restore(self, version: int) -> None:
        """Restore an earlier version by committing it as a new version. No data is copied."""
        latest_version = self._newest_version()
        if not 1 <= version <= latest_version:
            raise ValueError(
                f"{self.root} has no version {version}; its newest is {latest_version}"
            )
        self._publish(latest_version + 1, self.snapshot(version).manifest)

    def superseded_folders(self, retained_versions: int) -> list[str]:
        """Return the folders referenced only by versions before the last ``retained_versions``."""
        if retained_versions < 1:
            raise ValueError("The newest version must be kept")

        def get_referenced_folders(versions: range) -> set[str]:
            snapshots = map(self.snapshot, versions)
            return {
                f
                for s in snapshots
                for name in s.manifest["tables"]
                for f in s.folders(name)
            }

        versions = range(1, self._newest_version() + 1)
        return sorted(
            get_referenced_folders(versions[:-retained_versions])
            - get_referenced_folders(versions[-retained_versions:])
        )

    def _publish(self, version: int, manifest: dict[str, Any]) -> None:
        self._manifests.publish_text(
            _format_manifest_name(version), json.dumps(manifest)
        )
        logger.info("Published version %d of %s", version, self.root)

    def _newest_version(self) -> int:
        """Binary-search for the latest version, as streams create too many to list every batch."""

        def is_missing(version: int) -> bool:
            return not self._manifests.has(_format_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _format_manifest_name(version: int) -> str:
    return f"{version:08d}.json"
