"""Store a corpus as a single stream of raw token ids, split across consecutive shard files.

A shard contains only little-endian unsigned ids (16-bit if the vocabulary fits, otherwise 32-bit),
so a trainer can memory-map it. Tasks access the files through ``pyarrow.fs``, so the folder must
be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matledger.llm.arrays import (
    MAX_BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    slice_by_weight,
    split_batches,
)
from matledger.llm.frames import extend_schema, in_small_batches, select_unique_by_id
from matledger.llm.tokenizing import load_encoder
from matledger.sources.scratch import materialize

# DataFrames pack token ids into binary values with this dtype, regardless of the shard dtype.
PACKED_ID_DTYPE = np.dtype("<u4")

_TOKENS_PER_TASK = 1 << 24
_TOKENS_PER_BATCH = 1 << 20


class TokenShards:
    """Reader for the shard files in ``folder``, given their NumPy dtype and token counts."""

    def __init__(self, folder: str, id_type: str, sizes: list[int]):
        self.folder = folder
        self.id_type = id_type
        self.sizes = sizes
        self.borders = lengths_to_offsets(sizes)

    def stream_position(self, shard: str, offset: str) -> Column:
        """Convert an offset within a shard to a global position in the token stream."""
        shard_starts = F.from_json(
            F.lit(json.dumps(self.borders.tolist())), "array<bigint>"
        )
        return shard_starts[F.col(shard)] + F.col(offset)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, which may span multiple shards."""
        ids = np.empty(end - start, PACKED_ID_DTYPE)
        itemsize = np.dtype(self.id_type).itemsize
        position = start
        while position < end:
            shard = int(np.searchsorted(self.borders, position, side="right")) - 1
            shard_start = int(self.borders[shard])
            stop = min(end, int(self.borders[shard + 1]))
            with open_file(self.folder, _shard_filename(shard)) as file:
                data = file.read_at(
                    (stop - position) * itemsize, (position - shard_start) * itemsize
                )
            ids[position - start : stop - start] = np.frombuffer(data, self.id_type)
            position = stop
        return ids

    def with_ids(self, spans: DataFrame) -> DataFrame:
        """Add a packed ``ids`` column for the spans defined by ``start`` and ``n_tokens``.

        Only the span metadata is shuffled. Each task reads one range of the stream and coalesces
        adjacent spans into a single read.
        """

        def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_weight(
                    batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
                ):
                    yield batch[rows].append_column(
                        "ids", self._read_batch(batch[rows])
                    )

        num_partitions = int(self.borders[-1]) // _TOKENS_PER_TASK + 1
        partition_id = F.floor(F.col("start") / _TOKENS_PER_TASK).cast("int")
        sorted_df = spans.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("start")
        return sorted_df.mapInArrow(read_spans, extend_schema(spans, "ids binary"))

    def _read_batch(self, spans: pa.RecordBatch) -> pa.Array:
        starts = spans["start"].to_numpy()
        lengths = spans["n_tokens"].to_numpy()
        ends = starts + lengths
        bounds = [0, *(np.flatnonzero(starts[1:] != ends[:-1]) + 1), len(starts)]
        chunks = [
            self.read(int(starts[low]), int(ends[high - 1]))
            for low, high in pairwise(bounds)
        ]
        return to_binary_array(np.concatenate(chunks), lengths_to_offsets(lengths))


@in_small_batches
def write_shards(
    documents: DataFrame, tokenizer_path: str, end_id: int, folder: str
) -> tuple[TokenShards, DataFrame]:
    """Tokenize each document, append ``end_id``, and write the token ids in ``doc_id`` order.

    Returns the shards and a DataFrame of ``doc_id``, ``shard``, ``offset`` and ``n_tokens``. Each
    partition computes its own offsets while writing, so only per-shard totals are collected.
    """
    encoder = load_encoder(documents.sparkSession, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with create_file(folder, _shard_filename(shard)) as file:
            for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
                ids, batch_offsets = encoder.encode(batch["text"])
                file.write(
                    np.insert(ids, batch_offsets[1:], end_id).astype(id_type).tobytes()
                )
                offsets = tokens_written + lengths_to_offsets(
                    np.diff(batch_offsets) + 1
                )
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )

    texts = select_unique_by_id(documents, "doc_id", "text")
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    locations = sorted_df.mapInArrow(
        write_shard, "doc_id long, shard int, offset long, n_tokens long"
    )
    locations = materialize(locations, "token-places")
    tokens_per_shard = dict(locations.groupBy("shard").sum("n_tokens").collect())
    sizes = [
        tokens_per_shard.get(shard, 0)
        for shard in range(max(tokens_per_shard, default=-1) + 1)
    ]
    return TokenShards(folder, id_type, sizes), locations


def open_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary path, so the task is safe to retry."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    # Hadoop paths are not URL-encoded and use the s3a:// scheme for S3.
    return FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://", 1))


def _shard_filename(shard: int) -> str:
    return f"shard-{shard:07d}.ids"
