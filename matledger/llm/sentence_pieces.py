"""SentencePiece encoding and decoding. Encoding is one Viterbi pass driven by Aho-Corasick.

The automaton scans a text once. At each position, its output links list the pieces that end there,
and each piece relaxes the best score for that position. This is sufficient for a unigram model. In
a BPE model the scores are merge priorities, so one piece may follow another only if running BPE on
their concatenation yields exactly those two pieces. Only one path satisfies this constraint at
every step, and it is the model's canonical encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from matledger.llm.arrays import (
    MAX_BATCH_BYTES,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    split_batches,
    wrap_texts,
)
from matledger.llm.tokenizing import SharedEncoder, WordEncoder, decode_token_ids

_SPACE_MARK = "\u2581"
_UNKNOWN_TEXT = " \u2047 "
_PAIR_CACHE_SIZE = 1 << 18
_IDS_PER_BATCH = 1 << 21
# Detects models that apply Unicode or whitespace normalization, which would change this text.
_PROBE_TEXT = " A  \ufb01\n"


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. Pieces use plain spaces instead of the U+2581 marker."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spellings: list[bytes]
    by_merges: bool


def load_piece_model(path: str, by_merges: bool = True) -> PieceModel:
    """Load a SentencePiece model file. Pass ``by_merges=False`` for a unigram model.

    Only lossless models are accepted: they must add a leading space, apply no other normalization,
    and support byte fallback.
    """
    processor = SentencePieceProcessor(model_file=path)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    preserves_text = (
        processor.normalize(_PROBE_TEXT).replace(_SPACE_MARK, " ") == f" {_PROBE_TEXT}"
    )
    if not preserves_text or not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} rewrites its input or has no byte fallback")

    ids = {}
    token_bytes = [b""] * processor.get_piece_size()
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    for piece_id in range(len(token_bytes)):
        if not any(is_special(piece_id) for is_special in special_checks):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            ids[piece], token_bytes[piece_id] = piece_id, piece.encode()
    for byte, piece_id in enumerate(byte_ids):
        token_bytes[piece_id] = bytes([byte])
    token_bytes[processor.unk_id()] = _UNKNOWN_TEXT.encode()
    scores = {piece: processor.get_score(piece_id) for piece, piece_id in ids.items()}
    return PieceModel(ids, scores, byte_ids, token_bytes, by_merges)


def encode_pieces(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode each row's full ``text`` and return its ``doc_id`` and piece ``ids``.

    With ``verify``, the ids are also decoded and ``round_trips`` reports whether the result matches
    the text. A null or empty text produces no ids. Out-of-vocabulary characters use byte fallback,
    as does U+2581, which would otherwise decode to a space. Ties between paths are broken by the
    longer last piece. Every input row produces an output row regardless of its id, and other
    columns are ignored. No shuffle is required.
    """
    encoder = SharedEncoder(documents.sparkSession, partial(_build_encoder, model))
    token_bytes = _build_token_bytes(model)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            texts = batch["text"].fill_null("")
            prefixed_texts = pc.if_else(
                pc.equal(texts, ""), "", wrap_texts(texts, " ", "")
            )
            ids, offsets = encoder.encode(prefixed_texts)
            columns = {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
            if verify:
                columns["round_trips"] = pc.equal(
                    _decode_ids(ids, offsets, token_bytes), texts
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", round_trips boolean" if verify else "")
    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        encode_partition, schema
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` and return its ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string, and control ids produce no output. A null or
    out-of-vocabulary id decodes to U+2047 surrounded by spaces, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = _build_token_bytes(model)
    unknown_id = len(token_bytes) - 1

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_weight(lengths, _IDS_PER_BATCH):
                ids = batch["ids"][row_slice].flatten().fill_null(unknown_id).to_numpy()
                ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                texts = _decode_ids(
                    ids, lengths_to_offsets(lengths[row_slice]), token_bytes
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids_df = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return ids_df.mapInArrow(decode_partition, "doc_id long, text string")


class Segmenter:
    """Segments a string into pieces using Viterbi search."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()
        alphabet = "".join(piece for piece in model.ids if len(piece) == 1)
        self._unknown_run = re.compile(f"([^{re.escape(alphabet)}]+)")
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)

    def encode(self, text: str) -> list[int]:
        known_run, *rest = self._unknown_run.split(text)
        ids = self._best_path(known_run)
        for unknown_run, known_run in zip(rest[0::2], rest[1::2]):
            ids += [self._model.byte_ids[byte] for byte in unknown_run.encode()]
            ids += self._best_path(known_run)
        return ids

    def _best_path(self, text: str) -> list[int]:
        # Index i describes the best path ending at character i; index -1 is the empty path.
        best_scores = [-inf] * len(text) + [0.0]
        last_pieces = [""] * (len(text) + 1)
        is_unigram = not self._model.by_merges
        may_follow = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(text):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and (
                is_unigram or may_follow(last_pieces[end - length], piece)
            ):
                best_scores[end], last_pieces[end] = path_score, piece
        path, end = [], len(text) - 1
        while end >= 0:
            path.append(self._model.ids[last_pieces[end]])
            end -= len(last_pieces[end])
        return path[::-1]

    def _survives_merging(self, left: str, right: str) -> bool:
        get_score = self._model.scores.get
        symbols = list(left + right)
        merge_scores = [
            get_score(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while (best_score := max(merge_scores, default=-inf)) > -inf:
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del merge_scores[merge_index]
            for neighbor in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(merge_scores))
            ):
                merge_scores[neighbor] = get_score(
                    symbols[neighbor] + symbols[neighbor + 1], -inf
                )
        return symbols == ([left, right] if left else [right])


def _build_encoder(model: PieceModel) -> WordEncoder:
    segmenter = Segmenter(model)
    has_multiword_pieces = any(re.search(r"\S[ \n]", piece) for piece in model.ids)
    return WordEncoder(
        lambda texts: list(map(segmenter.encode, texts)),
        by_word=not has_multiword_pieces,
    )


def _build_token_bytes(model: PieceModel) -> pa.Array:
    return pa.array([*model.spellings, _UNKNOWN_TEXT.encode()], pa.large_binary())


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array
) -> pa.Array:
    texts = decode_token_ids(ids, offsets, token_bytes)
    return pa.array([text.removeprefix(" ") for text in texts], pa.string())
