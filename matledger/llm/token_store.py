"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a folder containing:

- ``shard-N.ids``: the token ids of all documents in ascending ``doc_id`` order.
- ``index-N.mph``: the index for the document ids that hash to partition N. It contains a 64-bit
  key count, the pilots of a minimal perfect hash function, and one ``RECORD_DTYPE`` record per slot.
- ``manifest.json``, written last: the token dtype, shard sizes and number of index partitions.

A perfect hash function also maps unknown keys to a slot, so lookups verify the record's
fingerprint. The fingerprint is a bijective hash of the key, which rules out false positives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matledger.llm.arrays import splitmix64
from matledger.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from matledger.llm.token_shards import TokenShards, create_file, open_file, write_shards
from matledger.sources.files import Folder

MANIFEST_FILENAME = "manifest.json"
RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("size", "<u4")]
)

_HEADER_BYTES = 8
# Above this many keys, reading the whole index partition is faster than one point read per key.
_MAX_POINT_READS = 16
# Must match the seed of Spark's xxhash64.
_PARTITION_SEED = 42


class TokenStore:
    """Reader for a fully written token store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        manifest = json.loads(folder.read_text(MANIFEST_FILENAME))
        self.shards = TokenShards(
            folder.uri, manifest["id_type"], manifest["shard_sizes"]
        )
        self._parts = manifest["index_parts"]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids using four small reads, or None if it is not found."""
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key.tobytes(), _PARTITION_SEED)
        partition = int.from_bytes(digest, signed=True) % self._parts
        _, records = _lookup_records(self.shards.folder, partition, key)
        if not len(records):
            return None
        _, offset, shard, size = records[0].item()
        start = int(self.shards.borders[shard]) + offset
        return self.shards.read(start, start + size)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch the stored document for each distinct ``doc_id`` in ``keys``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, packed
        as little-endian unsigned 32-bit integers. Null and unknown keys are dropped.
        """
        folder = self.shards.folder

        def lookup_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partition = batch["part"][0].as_py()
                doc_ids, records = _lookup_records(
                    folder, partition, batch["doc_id"].to_numpy()
                )
                locations = {
                    name: records[name].astype(np.int64)
                    for name in RECORD_DTYPE.names[1:]
                }
                yield pa.record_batch({"doc_id": doc_ids, **locations})

        lookup_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        lookup_keys = lookup_keys.withColumn(
            "part", _partition_id(self._parts)
        ).repartitionById(self._parts, "part")
        matches = lookup_keys.mapInArrow(
            lookup_batches, "doc_id long, offset long, shard long, size long"
        )
        spans = matches.select(
            "doc_id",
            self.shards.stream_position("shard", "offset").alias("start"),
            F.col("size").alias("n_tokens"),
        )
        return self.shards.with_ids(spans)


def write_token_store(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    path: str,
    keys_per_part: int = 200_000,
) -> TokenStore:
    """Tokenize the full ``text`` of each ``doc_id`` and write a new store at ``path``.

    Every document ends with ``end_id``, so a null or empty text is stored as that token alone.
    Rows with a null id are dropped, and duplicate ids keep the lexicographically smallest text.
    Other columns are ignored. Empty input produces an empty store. Raises ``FileExistsError`` if
    the folder already contains a store.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.has(MANIFEST_FILENAME):
        raise FileExistsError(f"{folder.uri} holds a token store already")
    folder.create()
    shards, locations = write_shards(documents, tokenizer_path, end_id, folder.uri)
    num_partitions = locations.count() // keys_per_part + 1
    _write_index(locations, num_partitions, folder.uri)
    manifest = {
        "id_type": shards.id_type,
        "shard_sizes": shards.sizes,
        "index_parts": num_partitions,
    }
    folder.publish_text(MANIFEST_FILENAME, json.dumps(manifest))
    return TokenStore(spark, path)


def _write_index(locations: DataFrame, num_partitions: int, folder: str) -> None:
    def write_partition(partition: pa.Table, entries: pa.Table) -> pa.Table:
        n_keys = len(entries)
        fingerprints = _compute_fingerprints(entries["doc_id"].to_numpy())
        pilots = find_pilots(fingerprints)
        slots = compute_slots(
            fingerprints, pilots[compute_buckets(fingerprints, n_keys)], n_keys
        )
        fields = [entries[name].to_numpy() for name in ("offset", "shard", "n_tokens")]
        records = np.empty(n_keys, RECORD_DTYPE)
        records[slots] = np.rec.fromarrays([fingerprints, *fields], dtype=RECORD_DTYPE)
        with create_file(folder, _index_filename(partition["part"][0].as_py())) as file:
            file.write(n_keys.to_bytes(_HEADER_BYTES, "little"))
            file.write(pilots.tobytes() + records.tobytes())
        return partition

    # Cogroup with all partition ids so that empty partitions also get an index file.
    partitions = locations.sparkSession.range(num_partitions).select(
        F.col("id").cast("int").alias("part")
    )
    entries = locations.withColumn("part", _partition_id(num_partitions)).groupBy(
        "part"
    )
    written = (
        partitions.groupBy("part")
        .cogroup(entries)
        .applyInArrow(write_partition, "part int")
    )
    written.write.format("noop").mode("append").save()


def _lookup_records(
    folder: str, partition: int, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``doc_ids`` in one index partition and return the matching ids and records."""
    fingerprints = _compute_fingerprints(doc_ids)
    with open_file(folder, _index_filename(partition)) as file:
        n_keys = int.from_bytes(file.read_at(_HEADER_BYTES, 0), "little")
        if not n_keys:
            return doc_ids[:0], np.empty(0, RECORD_DTYPE)
        n_pilots = bucket_count(n_keys)
        buckets = compute_buckets(fingerprints, n_keys)
        pilots = _read_items(file, _HEADER_BYTES, PILOT_DTYPE, n_pilots, buckets)
        slots = compute_slots(fingerprints, pilots, n_keys)
        records_offset = _HEADER_BYTES + n_pilots * PILOT_DTYPE.itemsize
        records = _read_items(file, records_offset, RECORD_DTYPE, n_keys, slots)
    is_match = records["fingerprint"] == fingerprints
    return doc_ids[is_match], records[is_match]


def _read_items(
    file: pa.NativeFile, offset: int, dtype: np.dtype, n_items: int, indices: np.ndarray
) -> np.ndarray:
    """Read the items at ``indices`` from an array stored at byte ``offset`` in ``file``."""
    if len(indices) > _MAX_POINT_READS:
        return np.frombuffer(file.read_at(n_items * dtype.itemsize, offset), dtype)[
            indices
        ]
    itemsize = dtype.itemsize
    items = [
        file.read_at(itemsize, offset + index * itemsize) for index in indices.tolist()
    ]
    return np.frombuffer(b"".join(items), dtype)


def _partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions)).cast("int")


def _compute_fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return splitmix64(doc_ids.astype(np.uint64))


def _index_filename(partition: int) -> str:
    return f"index-{partition:07d}.mph"
