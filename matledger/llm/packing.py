"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

The first pass tokenizes the documents into shards and counts the tokens in each partition. A prefix
sum over those counts converts partition-local offsets into global offsets in the token stream. The
second pass splits the stream at every multiple of the window size. Token ids are never shuffled:
tasks read their windows directly from the shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.llm.token_shards import PACKED_ID_DTYPE, write_shards
from matledger.sources.scratch import create_scratch_folder


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 1024,
    pad_id: int = 0,
) -> DataFrame:
    """Pack all documents, in ``doc_id`` order, into sequences of ``window`` token ids.

    Returns one row per sequence:

    - ``sequence_id``, starting at 0, and ``n_tokens``, the token count before padding.
    - ``ids``, packed as little-endian unsigned 32-bit integers. Only the last sequence can be
      short; it is padded with ``pad_id`` unless its length is a power of two.
    - ``boundaries``, one struct per document segment: its ``offset`` in the sequence, its
      ``length``, its ``doc_id``, its ``start`` in the document, and the document's ``doc_tokens``.

    Every document ends with ``eos_id``, so a null or empty text yields only that token. A long text
    spans multiple sequences. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically smallest text. Other columns are ignored, and empty input gives empty output.
    The result does not depend on how the input is partitioned.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    scratch_dir = create_scratch_folder(documents.sparkSession, "token-stream")
    shards, doc_offsets = write_shards(documents, tokenizer_path, eos_id, scratch_dir)
    spans = doc_offsets.select(
        "doc_id",
        shards.stream_position("shard", "offset").alias("first"),
        F.col("n_tokens").alias("doc_tokens"),
    )
    sequences = shards.with_ids(_build_windows(spans, window))
    return sequences.select(
        "sequence_id", "n_tokens", _pad_ids(window, pad_id).alias("ids"), "boundaries"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``boundaries`` into one row per segment, with its ``sequence_id`` and packed ``ids``."""
    id_bytes = PACKED_ID_DTYPE.itemsize
    segment_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    return sequences.select("sequence_id", F.inline("boundaries"), "ids").withColumn(
        "ids", segment_ids
    )


def _build_windows(spans: DataFrame, window: int) -> DataFrame:
    """Return each window's span in the token stream and its ``boundaries`` (at most ``window``)."""
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(window))
            for offset in (doc_start, doc_end - 1)
        )
    )
    window_start = F.col("sequence_id") * window
    segment_start = F.greatest(doc_start, window_start)
    segment_end = F.least(doc_end, window_start + window)
    boundary = F.struct(
        (segment_start - window_start).alias("offset"),
        (segment_end - segment_start).alias("length"),
        "doc_id",
        (segment_start - doc_start).alias("start"),
        "doc_tokens",
    )
    segments = spans.withColumn("sequence_id", F.explode(sequence_ids))
    return segments.groupBy("sequence_id").agg(
        window_start.alias("start"),
        F.sum(segment_end - segment_start).alias("n_tokens"),
        F.sort_array(F.collect_list(boundary)).alias("boundaries"),
    )


def _pad_ids(window: int, pad_id: int) -> Column:
    n_tokens = F.col("n_tokens")
    pad_bytes = np.array(pad_id, PACKED_ID_DTYPE).tobytes()
    skip_padding = (n_tokens == window) | (n_tokens.bitwiseAND(n_tokens - 1) == 0)
    return F.when(skip_padding, F.col("ids")).otherwise(
        F.rpad("ids", window * len(pad_bytes), F.lit(pad_bytes))
    )
