"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Sorting conversations by their leading turns gives a depth-first traversal of their prefix tree.
Each node is one turn and appears once in the tree's token stream. Position ids increase along the
path from the root, and each token attends to its ancestors' intervals and causally to its own node.
To the model, every path is therefore equivalent to the standalone conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from matledger.llm.arrays import (
    MEGABYTE,
    to_list_array,
    lengths_to_offsets,
    expand_spans,
    slice_by_weight,
    split_batches,
)
from matledger.llm.chat_template import ChatTemplate
from matledger.llm.frames import extend_schema
from matledger.llm.tokenizing import SharedEncoder, load_encoder, decode_token_ids
from matledger.operators.ordering import add_lead_and_ordinal
from matledger.operators.ranking import get_first_n_per_group
from matledger.operators.skew import broadcast_if_small
from matledger.operators.stacking import union_by_name

NODE_SCHEMA = (
    "tree_id long, conv_id long, start long, attends array<struct<start: long, end: long>>,"
    " token_ids array<int>, position_ids array<int>, loss_mask array<boolean>"
)

_DEFAULT_TEMPLATE = ChatTemplate()
_INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# Number of leading turns in the sort key. Adjacent conversations can still share deeper turns.
_MAX_SORT_TURNS = 64
_BATCH_BYTES = 2 * MEGABYTE
_IDS_PER_BATCH = 1 << 20


def build_chat_trees(
    conversations: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = _DEFAULT_TEMPLATE,
    tree_size: int = 256,
) -> DataFrame:
    """Merge rows of ``conv_id``, ``turn``, ``role`` and ``text`` into trees, one row per node.

    Each node has a ``tree_id`` (the tree's minimum ``conv_id``), a ``start`` offset in the tree's
    token stream, ``token_ids``, ``position_ids``, a ``loss_mask`` over assistant text, and
    ``attends``, the half-open intervals of its ancestors. Each conversation ends in a leaf with its
    ``conv_id`` and no tokens. Markers use the three ids following the vocabulary. If more than
    ``tree_size`` conversations share a prefix, they are split across multiple trees.

    Null roles and texts are treated as empty. Rows are ordered by ``turn`` (nulls last), role and
    text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are dropped,
    extra columns are ignored, and empty input yields no nodes. Turns are streamed, so conversation
    length is unbounded.
    """
    encoder = load_encoder(
        conversations.sparkSession, tokenizer_path, literal_specials=True
    )
    first_marker_id = _load_byte_level_tokenizer(tokenizer_path).get_vocab_size()

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _TraversalState()
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            yield _build_node_batch(
                batch, *_encode_turns(batch, encoder, first_marker_id), state
            )

    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    tree_positions = broadcast_if_small(
        _assign_tree_positions(turns, tree_size), "tree-seats"
    )
    turns_and_leaves = [
        turns.join(tree_positions, "conv_id").withColumn("is_leaf", F.lit(False)),
        tree_positions.withColumn("is_leaf", F.lit(True)),
    ]
    order = ["tree_id", "seat", "is_leaf", F.asc_nulls_last("turn"), "role", "text"]
    sorted_df = (
        union_by_name(turns_and_leaves, fill_missing=True)
        .repartition("tree_id")
        .sortWithinPartitions(*order)
    )
    escaped = {name: template.escape(F.col(name)) for name in ("role", "text")}
    return (
        sorted_df.drop("seat", "turn")
        .withColumns(escaped)
        .mapInArrow(build_nodes, NODE_SCHEMA)
    )


def read_conversations(
    nodes: DataFrame, tokenizer_path: str, template: ChatTemplate = _DEFAULT_TEMPLATE
) -> DataFrame:
    """Reconstruct conversations from stored trees by decoding the turns each leaf attends to.

    Returns ``conv_id``, the ``position`` of the turn's first token, its ``role`` and ``text``, the
    ``loss_text`` selected by its mask, and ``formatted_chars``, its length including markers and
    escapes.
    """
    token_bytes = _build_token_bytes(
        _load_byte_level_tokenizer(tokenizer_path), template
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            lengths = input_batch["token_ids"].value_lengths().to_numpy()
            for row_slice in slice_by_weight(lengths, _IDS_PER_BATCH):
                batch = input_batch[row_slice]
                offsets = lengths_to_offsets(lengths[row_slice])
                ids = batch["token_ids"].flatten().to_numpy()
                mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
                masked = decode_token_ids(
                    ids[mask], lengths_to_offsets(mask)[offsets], token_bytes
                )
                yield (
                    batch.drop_columns(["token_ids", "loss_mask"])
                    .append_column(
                        "formatted", decode_token_ids(ids, offsets, token_bytes)
                    )
                    .append_column("masked", masked)
                )

    is_leaf = F.col("conv_id").isNotNull()
    position = F.col("position_ids")[0].alias("position")
    encoded = nodes.filter(~is_leaf).select(
        "tree_id", "start", position, "token_ids", "loss_mask"
    )
    node_metadata = encoded.drop("token_ids", "loss_mask")
    decoded = encoded.mapInArrow(
        decode, extend_schema(node_metadata, "formatted string, masked string")
    )
    start = F.col("start")
    is_attended = F.exists(
        "attends", lambda span: (span["start"] <= start) & (start < span["end"])
    )
    leaves = broadcast_if_small(
        nodes.filter(is_leaf).select("tree_id", "conv_id", "attends"), "leaves"
    )
    role, text = template.parse(F.col("formatted"))
    turns = decoded.join(leaves, "tree_id").filter(is_attended)
    return turns.select(
        "conv_id",
        "position",
        role.alias("role"),
        text.alias("text"),
        template.unescape(F.col("masked")).alias("loss_text"),
        F.length("formatted").alias("formatted_chars"),
    )


class _Ancestor(NamedTuple):
    digest: bytes
    # Token count and stream intervals of the path from the root through this node.
    depth: int
    intervals: tuple[tuple[int, int], ...]


class _TraversalState:
    """Depth-first traversal state that tracks the path of the most recent conversation."""

    def __init__(self) -> None:
        self._tree_id: int | None = None
        self._path = [_Ancestor(b"", 0, ())]
        self._level = 0
        self._emitted = 0

    def step(self, tree_id: int, ids: np.ndarray) -> tuple[int, _Ancestor] | None:
        """Advance by one turn, or end the conversation if ``ids`` is empty.

        Returns the new node's start offset and parent, or None if the turn is already in the tree.
        """
        if tree_id != self._tree_id:
            self._tree_id, self._emitted = tree_id, 0
            del self._path[1:]
        start = self._emitted
        parent = self._path[self._level]
        if not len(ids):
            self._level = 0
            return start, parent
        self._level += 1
        digest = xxhash.xxh128_digest(ids)
        if self._level < len(self._path) and self._path[self._level].digest == digest:
            return None
        self._emitted += len(ids)
        prev_intervals = parent.intervals
        interval_start = start
        if prev_intervals and prev_intervals[-1][1] == start:
            prev_intervals, interval_start = prev_intervals[:-1], prev_intervals[-1][0]
        intervals = (*prev_intervals, (interval_start, self._emitted))
        self._path[self._level :] = [
            _Ancestor(digest, parent.depth + len(ids), intervals)
        ]
        return start, parent


def _assign_tree_positions(turns: DataFrame, tree_size: int) -> DataFrame:
    """Assign each ``conv_id`` a ``tree_id`` and a position in traversal order (``seat``)."""
    digests = turns.select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("digest")
    )
    order = [F.asc_nulls_last("turn"), "digest"]
    leading_turns = get_first_n_per_group(
        digests, ["conv_id"], order, _MAX_SORT_TURNS, "place"
    )
    prefix = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
    prefixes = leading_turns.groupBy("conv_id").agg(prefix.alias("opening"))
    with_root = prefixes.withColumn("root", F.col("opening")[0])
    ranked = add_lead_and_ordinal(with_root, "root", ["opening", "conv_id"], "conv_id")
    tree_window = Window.partitionBy(
        "root", F.floor((F.col("ordinal") - 1) / tree_size)
    )
    tree_id = F.min("conv_id").over(tree_window).alias("tree_id")
    return ranked.select("conv_id", tree_id, F.col("ordinal").alias("seat"))


def _encode_turns(
    batch: pa.RecordBatch, encoder: SharedEncoder, first_marker_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids, loss mask and row offsets of a batch. Leaf rows have no tokens."""
    role_ids, role_offsets = encoder.encode(batch["role"])
    text_ids, text_offsets = encoder.encode(batch["text"])
    role_lengths = np.diff(role_offsets)
    text_lengths = np.diff(text_offsets)
    is_turn = ~batch["is_leaf"].to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(role_lengths + text_lengths + 3 * is_turn)
    begins = offsets[:-1]
    separators = offsets[:-1] + role_lengths + 1
    ends = offsets[1:] - 1
    ids = np.empty(offsets[-1], np.int32)
    mask = np.zeros(offsets[-1], bool)
    for marker_id, indices in enumerate((begins, separators, ends), first_marker_id):
        ids[indices[is_turn]] = marker_id
    text_indices = expand_spans(separators + 1, text_lengths)
    ids[expand_spans(begins + 1, role_lengths)], ids[text_indices] = role_ids, text_ids
    is_assistant = pc.equal(batch["role"], "assistant").fill_null(False)
    mask[text_indices] = np.repeat(
        is_assistant.to_numpy(zero_copy_only=False), text_lengths
    )
    return ids, mask, offsets


def _build_node_batch(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    mask: np.ndarray,
    offsets: np.ndarray,
    state: _TraversalState,
) -> pa.RecordBatch:
    steps = map(state.step, batch["tree_id"].to_pylist(), np.split(ids, offsets[1:-1]))
    new_nodes = {row: step for row, step in enumerate(steps) if step}
    rows = np.array(list(new_nodes), np.int64)
    depths = np.array([parent.depth for _, parent in new_nodes.values()], np.int64)
    lengths = np.diff(offsets)[rows]
    token_indices = expand_spans(offsets[rows], lengths)
    node_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "tree_id": batch["tree_id"].take(rows),
            "conv_id": pc.if_else(batch["is_leaf"], batch["conv_id"], None).take(rows),
            "start": np.array([start for start, _ in new_nodes.values()], np.int64),
            "attends": pa.array(
                [parent.intervals for _, parent in new_nodes.values()], _INTERVALS_TYPE
            ),
            "token_ids": to_list_array(ids[token_indices], node_offsets),
            "position_ids": to_list_array(
                expand_spans(depths, lengths).astype(np.int32), node_offsets
            ),
            "loss_mask": to_list_array(mask[token_indices], node_offsets),
        }
    )


def _load_byte_level_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.decoder, decoders.ByteLevel
    ):
        raise ValueError(f"{path} is not a lossless byte-level tokenizer")
    return tokenizer


def _build_token_bytes(tokenizer: Tokenizer, template: ChatTemplate) -> pa.Array:
    """Map each token id to its bytes. The vocabulary encodes unprintable bytes from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(unprintable, 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]
    return pa.array(
        [*token_bytes, *map(str.encode, template.markers)], pa.large_binary()
    )
