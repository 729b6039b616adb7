"""Merge-on-read upserts into a warehouse table, writing only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matledger.operators.ranking import get_first_per_group
from matledger.sources.warehouse import Transaction, Snapshot

_METADATA_SCHEMA = (
    StructType().add("_deleted", "boolean").add("_write", "long").add("_range", "long")
)
# A range spans 2**3 values of the first key column, so it repeats and is dictionary-encoded.
_RANGE_BITS = 3
_MAX_LISTED_RANGES = 100_000
# Data with fewer row groups than this is scanned in full, without pruning.
_MANY_ROW_GROUPS_THRESHOLD = 20
# If this fraction of the ranges each lie in a single file, sorting would barely speed up lookups.
_MAX_RANGE_FRACTION = 0.95


class _Layout(NamedTuple):
    """Whether stored rows are known to have unique keys and to be clustered by key."""

    is_unique: bool = False
    is_clustered: bool = False


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of sequence-numbered writes, in which the latest row per ``key`` wins.

    Rows are sorted by the first key column, which must be numeric, and stored in small Parquet row
    groups. A lookup pushes down a filter on ranges of that column to prune all other row groups.

    After ``max_writes`` upserts the recent folders are compacted into one, which bounds both the
    number of folders and the stored versions per key. An older folder is rewritten only once the
    later ones together are at least as large.
    """

    name: str
    key: tuple[str, ...]
    max_writes: int = 32
    rows_per_group: int = 50_000

    def read(self, snapshot: Snapshot, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on its key columns."""
        return self._current(snapshot, matching).drop(*_METADATA_SCHEMA.names)

    def read_flagged(self, snapshot: Snapshot, flag_column: str) -> DataFrame:
        """Read the current rows, with ``flag_column`` marking those from the latest upsert."""
        is_latest = F.col("_write") == snapshot.properties[self._counter]
        return (
            self._current(snapshot)
            .withColumn(flag_column, is_latest)
            .drop(*_METADATA_SCHEMA.names)
        )

    def create(self, txn: Transaction, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        txn.create(self.name, StructType([*schema, *_METADATA_SCHEMA]))

    def upsert(
        self, txn: Transaction, df: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Insert or replace rows by key, and delete the keys of rows where ``deleted`` is true."""
        self._write(txn, df.withColumn("_deleted", F.lit(deleted)))

    def exchange(self, txn: Transaction, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the keys in ``old_df`` and upsert ``new_df``. A key in both keeps its new row."""
        tombstones_df = old_df.withColumn("_deleted", F.lit(True))
        self._write(
            txn, new_df.withColumn("_deleted", F.lit(False)).unionByName(tombstones_df)
        )

    @property
    def _counter(self) -> str:
        return f"{self.name}.writes"

    def _current(
        self, snapshot: Snapshot, matching: DataFrame | None = None
    ) -> DataFrame:
        sizes = snapshot.folder_sizes(self.name)
        if matching is None and len(sizes) > 1 and sizes[0] > sum(sizes[1:]):
            return self._patched(snapshot).filter(~F.col("_deleted"))
        df = snapshot[self.name]
        if matching is not None:
            if sum(sizes) > _MANY_ROW_GROUPS_THRESHOLD * self.rows_per_group:
                df = df.filter(self._in_ranges_of(matching))
            df = df.join(matching, matching.columns, "semi").select(df.columns)
        return (self._newest(df) if len(sizes) > 1 else df).filter(~F.col("_deleted"))

    def _patched(self, snapshot: Snapshot) -> DataFrame:
        """Merge later deltas onto the base folder. Small deltas avoid shuffling the base."""
        base_folder, *delta_folders = snapshot.folders(self.name)
        base_df = snapshot.read(self.name, [base_folder])
        delta_df = snapshot.read(self.name, delta_folders)
        join_condition = [
            base_df[column].eqNullSafe(delta_df[column]) for column in self.key
        ]
        latest_df = self._newest(
            delta_df, self._layout(snapshot, delta_folders).is_unique
        )
        return base_df.join(delta_df, join_condition, "anti").unionByName(latest_df)

    def _newest(self, df: DataFrame, is_unique: bool = False) -> DataFrame:
        return (
            df
            if is_unique
            else get_first_per_group(df, self.key, F.desc("_write"), "_deleted")
        )

    def _layout(self, snapshot: Snapshot, folders: Sequence[str]) -> _Layout:
        """Check key uniqueness and clustering, which is far cheaper than shuffling the rows.

        Skipped for multiple writes or composite keys, where the first column almost always repeats.
        """
        if len(folders) > 1 or len(self.key) > 1:
            return _Layout()
        file_hash = F.xxhash64("_metadata.file_name")
        num_rows = F.count("*")
        is_unique = F.size(F.collect_set(self.key[0])) == num_rows
        # A single-row range is no evidence of clustering.
        is_in_one_file = (num_rows > 1) & (F.min(file_hash) == F.max(file_hash))
        by_range = snapshot.read(self.name, folders).groupBy("_range")
        range_stats_df = by_range.agg(
            is_unique.alias("is_unique"), is_in_one_file.alias("is_whole")
        )
        is_clustered = F.count_if("is_whole") >= _MAX_RANGE_FRACTION * F.count("*")
        return _Layout(
            *range_stats_df.agg(F.bool_and("is_unique"), is_clustered).first()
        )

    def _range(self) -> Column:
        return F.shiftright(F.col(self.key[0]).cast("bigint"), _RANGE_BITS)

    def _in_ranges_of(self, keys_df: DataFrame) -> Column:
        """Build a pushdown filter, unless the keys span too many ranges for pruning to help."""
        ranges = (
            keys_df.select(self._range())
            .dropna()
            .distinct()
            .take(_MAX_LISTED_RANGES + 1)
        )
        if not 0 < len(ranges) <= _MAX_LISTED_RANGES:
            return F.lit(bool(ranges))
        return F.expr(f"_range IN ({', '.join(f'{row[0]}L' for row in ranges)})")

    def _write(self, txn: Transaction, changes_df: DataFrame) -> None:
        sequence_number = txn.properties[self._counter] = (
            txn.properties.get(self._counter, 0) + 1
        )
        metadata_columns = {
            "_write": F.lit(sequence_number).cast("bigint"),
            "_range": self._range(),
        }
        rows_written = self._append(txn, changes_df.withColumns(metadata_columns))
        sizes = txn.folder_sizes(self.name)
        if len(sizes) > self.max_writes:
            compaction_candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self._fold(txn, first=next(compaction_candidates, len(sizes) - 2))
        elif rows_written > _MANY_ROW_GROUPS_THRESHOLD * self.rows_per_group:
            # Rows are only sorted within partitions, so row groups may still span wide key ranges.
            self._fold(txn, first=len(sizes) - 1)

    def _fold(self, txn: Transaction, first: int) -> None:
        """Compact folders from index ``first`` onward, unless already unique and clustered."""
        folders = txn.folders(self.name)[first:]
        layout = self._layout(txn, folders)
        if layout.is_unique and layout.is_clustered:
            return
        latest_df = self._newest(txn.read(self.name, folders), layout.is_unique)
        txn.keep_folders(self.name, first)
        compacted_df = latest_df if first else latest_df.filter(~F.col("_deleted"))
        # With unique keys each range has few rows, so it never needs to be split across files.
        partition_columns = ["_range"] if layout.is_unique else self.key
        self._append(txn, compacted_df.repartitionByRange(*partition_columns))

    def _append(self, txn: Transaction, df: DataFrame) -> int:
        options = {"parquet.block.row.count.limit": self.rows_per_group}
        return txn.append(self.name, df.sortWithinPartitions(self.key[0]), options)
